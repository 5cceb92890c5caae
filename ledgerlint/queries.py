"""Named queries: each takes (spark, folder holding the input tables) and returns a DataFrame.

Every query reads the submitted sources (and, where it needs them, the
compiler outputs, sample requests and the fixed catalog tables) from the
folder, so its work grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from . import session
from .operators import tree as tree_ops
from .plans import function_risk as by_function
from .plans import history, latest, line_audit, release, samples
from .plans.access_audit import AccessAudit
from .plans.corpus import Corpus
from .plans.dual_audit import DualAudit
from .plans.projects import ProjectAudit
from .plans.reports import Audits
from .plans.scans import ScanAnswers
from .functions.text import WHITESPACE
from .sources import compiler, interfaces, tables


def _corpus(spark: SparkSession, folder: str) -> Corpus:
    session.configure(spark)
    return Corpus.from_folder(spark, folder)


def _published(spark, job, rows, wanted, **split_by):
    """Publish all tables of one run under the shared work folder; returns table ``wanted`` as read back."""
    done = release.Releases(spark, session.work_dir(spark, job)).publish(rows, split_by)
    return spark.read.schema(rows[wanted].schema).parquet(f"{done}/{wanted}").select(rows[wanted].columns)


# ---- submissions and lexical tables -------------------------------------------------

def accepted_sources(spark, folder):
    """Validated, stripped texts: one row per submission with non-blank code."""
    c = _corpus(spark, folder)
    return c.accepted.select("contract_id", "project", "path", "code", "line_count", "received_at")


def submission_rejects(spark, folder):
    """Quarantine of submissions without usable code, with the reason."""
    return _published(spark, "rejects", {"quarantine": _corpus(spark, folder).rejects}, "quarantine")


def source_lines(spark, folder):
    return _corpus(spark, folder).lines.select("contract_id", "line_no", "raw")


# Reference SQL (DuckDB): every accepted, stripped text split on LF into numbered pieces.
SOURCE_LINES_SQL = f"""
WITH a AS (
  SELECT DISTINCT contract_id, trim(code, '{WHITESPACE}') AS code FROM contract_sources
  WHERE code IS NOT NULL AND trim(code, '{WHITESPACE}') <> ''
)
SELECT contract_id, CAST(generate_subscripts(string_split(code, chr(10)), 1) AS INTEGER) AS line_no,
       unnest(string_split(code, chr(10))) AS raw
FROM a
"""


def strip_comments(spark, folder):
    return _corpus(spark, folder).lines.select("contract_id", "line_no", "clean")


def line_classifiers(spark, folder):
    return _corpus(spark, folder).classified.select(
        "contract_id", "line_no", "call_with_value", "send_transfer", "loop_start", "delegatecall", "brace_delta"
    )


def state_update_lines(spark, folder):
    return _corpus(spark, folder).classified.select("contract_id", "line_no", "update_v1", "update_v2")


def brace_blocks(spark, folder):
    """Every '{' of each accepted raw text with its matching '}' (offsets in code points)."""
    return _corpus(spark, folder).raw_braces


def syntax_checks(spark, folder):
    return DualAudit(_corpus(spark, folder)).syntax_checks


def pattern_catalog(spark, folder):
    p = _corpus(spark, folder).patterns
    w = Window.partitionBy("engine")
    return p.select(
        "engine", "pattern_id", "name", "severity", "polarity", "fix", "ref",
        F.count("*").over(w).cast("long").alias("rules_in_engine"),
    )


# Reference SQL (DuckDB): the catalog with the number of patterns of each engine.
PATTERN_CATALOG_SQL = """
SELECT engine, pattern_id, name, severity, polarity, fix, ref,
       CAST(count(*) OVER (PARTITION BY engine) AS BIGINT) AS rules_in_engine
FROM (SELECT DISTINCT engine, pattern_id, name, severity, polarity, fix, ref FROM audit_patterns)
"""


# ---- line rule sets -----------------------------------------------------------------

def guard_presence(spark, folder):
    """Whether each text names a reentrancy guard. For the dual engine, a fixed remark stands for the line that isn't there."""
    rows = line_audit.rule_rows(_corpus(spark, folder), 1)
    missing = (F.col("engine") == "dual") & (F.col("pattern_id") == "missing_nonreentrant")
    return rows.withColumn("snippet", F.when(missing, "// No ReentrancyGuard found").otherwise(F.col("snippet")))


def call_before_update(spark, folder):
    return line_audit.rule_rows(_corpus(spark, folder), 2)


def raw_value_calls(spark, folder):
    return line_audit.rule_rows(_corpus(spark, folder), 3)


def send_transfer_lines(spark, folder):
    return line_audit.rule_rows(_corpus(spark, folder), 4)


def loop_value_calls(spark, folder):
    return line_audit.rule_rows(_corpus(spark, folder), 5)


def delegatecall_lines(spark, folder):
    return line_audit.rule_rows(_corpus(spark, folder), 6)


def fallback_logic(spark, folder):
    return line_audit.rule_rows(_corpus(spark, folder), 7)


def line_findings(spark, folder):
    return line_audit.line_findings(_corpus(spark, folder))


def line_audit_findings(spark, folder):
    """Batch line-engine audit: one row per de-duplicated finding of every accepted text.

    Scores, severity counts and the quarantine are published with the findings.
    """
    c = _corpus(spark, folder)
    return _published(spark, "line-audit", {
        "findings": line_audit.audit(c), "scores": line_audit.scores(c), "summary": line_audit.summary(c), "quarantine": c.rejects,
    }, "findings", findings="severity")


def line_scores(spark, folder):
    return line_audit.scores(_corpus(spark, folder))


def text_reuse(spark, folder):
    """Texts submitted under several ids, with their line score."""
    return line_audit.text_reuse(_corpus(spark, folder))


def range_join_check(spark, folder):
    return line_audit.range_join_check(_corpus(spark, folder))


# ---- access engine ------------------------------------------------------------------

def _access(spark, folder) -> AccessAudit:
    return AccessAudit(_corpus(spark, folder))


def functions_access(spark, folder):
    return _access(spark, folder).functions_table()


def prefix_bodies(spark, folder):
    return _access(spark, folder).prefix_bodies()


def modifier_definitions(spark, folder):
    return _access(spark, folder).modifiers


def role_variables(spark, folder):
    return _access(spark, folder).roles_table()


def contract_names(spark, folder):
    c = _corpus(spark, folder)
    n = DualAudit(c).definitions.groupBy("contract_id").agg(F.count("*").alias("n"))
    j = AccessAudit(c).contract_names.join(n, "contract_id", "left")
    return j.select("contract_id", "contract_name", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("contract_count"))


def ownable_usage(spark, folder):
    return _access(spark, folder).rule("openzeppelin_ownable")


def modifier_present(spark, folder):
    return _access(spark, folder).rule("modifier_present")


def weak_modifiers(spark, folder):
    return _access(spark, folder).rule("weak_modifier")


def tx_origin_lines(spark, folder):
    return _access(spark, folder).rule("tx_origin_auth")


def unprotected_selfdestruct(spark, folder):
    return _access(spark, folder).rule("unprotected_selfdestruct")


def unprotected_initializers(spark, folder):
    return _access(spark, folder).rule("unprotected_initializer")


def unprotected_sensitive(spark, folder):
    return _access(spark, folder).rule("unprotected_sensitive_function")


def public_state_writers(spark, folder):
    return _access(spark, folder).rule("public_state_changing_function")


def ownership_checks(spark, folder):
    return _access(spark, folder).rule("missing_zero_address_check", "missing_event_on_ownership_change")


def hardcoded_address_auth(spark, folder):
    return _access(spark, folder).rule("hardcoded_address_auth")


def single_step_ownership(spark, folder):
    return _access(spark, folder).rule("single_step_ownership_transfer", "renounce_ownership_present")


def access_audit_findings(spark, folder):
    """Batch access-control audit; scores, structure tables and the quarantine are published with the findings."""
    a = _access(spark, folder)
    return _published(spark, "access-audit", {
        "findings": a.audit(), "scores": a.scores, "functions": a.functions_table(), "modifiers": a.modifiers,
        "roles": a.roles_table(), "quarantine": a.corpus.rejects,
    }, "findings")


def access_scores(spark, folder):
    return _access(spark, folder).scores


def function_flags(spark, folder):
    return _access(spark, folder).function_flags()


# ---- dual engine --------------------------------------------------------------------

def _dual(spark, folder) -> DualAudit:
    return DualAudit(_corpus(spark, folder))


def contract_definitions(spark, folder):
    return _dual(spark, folder).definitions_table()


def functions_dual(spark, folder):
    return _dual(spark, folder).functions_table()


def call_lines(spark, folder):
    return _dual(spark, folder).call_lines_table()


def updates_after_call(spark, folder):
    return _dual(spark, folder).updates_after_call


def read_only_reentrancy(spark, folder):
    """View functions that read a state variable which another function updates only after its external call."""
    return _dual(spark, folder).read_only_reentrancy()


def struct_guard_findings(spark, folder):
    return _dual(spark, folder).structural_rule(1).drop("fn_no")


def struct_cei_findings(spark, folder):
    return _dual(spark, folder).structural_rule(2)


def struct_send_transfer(spark, folder):
    return _dual(spark, folder).structural_rule(3)


def cross_function_reentrancy(spark, folder):
    return _dual(spark, folder).structural_rule(4)


def struct_fallback(spark, folder):
    return _dual(spark, folder).structural_rule(5)


def syntax_issue_findings(spark, folder):
    return _dual(spark, folder).syntax_issue_findings()


def dual_audit_findings(spark, folder):
    """Batch dual audit; scores, layers, parser details and the quarantine are published with the findings."""
    d = _dual(spark, folder)
    return _published(spark, "dual-audit", {
        "findings": d.audit(), "scores": d.scores, "layers": d.layer_breakdown(), "parser": d.parser_meta(), "quarantine": d.corpus.rejects,
    }, "findings")


def dual_scores(spark, folder):
    return _dual(spark, folder).scores


def layer_breakdown(spark, folder):
    return _dual(spark, folder).layer_breakdown()


def layer_agreement(spark, folder):
    return _dual(spark, folder).layer_agreement()


def parser_meta(spark, folder):
    return _dual(spark, folder).parser_meta()


# ---- corpus reports -----------------------------------------------------------------

def _audits(spark, folder) -> Audits:
    return Audits(_corpus(spark, folder))


def severity_summary(spark, folder):
    return _audits(spark, folder).severity_summary()


def corpus_report(spark, folder):
    """Findings and affected contracts by engine, severity and pattern, published as a table."""
    return _published(spark, "report", {"report": _audits(spark, folder).corpus_report()}, "report")


def findings_report_order(spark, folder):
    return _audits(spark, folder).findings_report_order()


def detected_patterns(spark, folder):
    return _audits(spark, folder).detected_patterns()


def pattern_checklist(spark, folder):
    return _audits(spark, folder).pattern_checklist()


def pattern_prevalence(spark, folder):
    return _audits(spark, folder).pattern_prevalence()


def label_distribution(spark, folder):
    return _audits(spark, folder).label_distribution()


def score_quantiles_approx(spark, folder):
    return _audits(spark, folder).score_quantiles_approx()


def worst_contracts(spark, folder):
    return _audits(spark, folder).worst_contracts(100)


def engine_disagreement(spark, folder):
    """Contracts that the line and dual engines give different risk labels."""
    return _audits(spark, folder).engine_disagreement()


def finding_lifetimes(spark, folder):
    """When each weakness appeared in a project file, and when a later version fixed it."""
    return history.finding_lifetimes(_audits(spark, folder))


def remediation_plan(spark, folder):
    """Per project, the weaknesses of its current files by the score points they cost."""
    return history.remediation_plan(_audits(spark, folder))


def result_documents(spark, folder):
    return _audits(spark, folder).result_documents()


def latest_path_scores(spark, folder):
    """The newest version of each project file, merged into a published table of versions."""
    return latest.upsert(release.Releases(spark, session.work_dir(spark, "versions")), _corpus(spark, folder))


def project_scores(spark, folder):
    return latest.project_scores(_corpus(spark, folder))


# ---- demo samples -------------------------------------------------------------------

def sample_names(spark, folder):
    return samples.sample_names(tables.demo_samples(spark, folder))


def sample_scan(spark, folder):
    session.configure(spark)
    res = samples.sample_results(
        tables.demo_samples(spark, folder), tables.audit_patterns(spark, folder),
        tables.severity_weights(spark, folder), tables.audit_keywords(spark, folder),
    )
    return samples.answer(tables.sample_requests(spark, folder), res)


# ---- compiler outputs and trees -----------------------------------------------------

def _runs(spark, folder):
    session.configure(spark)
    return compiler.latest_runs(tables.compiler_outputs(spark, folder), tables.contract_sources(spark, folder))


def compiler_ingest(spark, folder):
    """Issues of the newest run of each submission, published with those runs and the quarantine."""
    sources = tables.contract_sources(spark, folder)
    runs = session.checkpoint_keeping_partitioning(_runs(spark, folder))
    return _published(spark, "compiler", {
        "issues": compiler.issues(runs, sources), "runs": runs, "quarantine": compiler.quarantine(tables.compiler_outputs(spark, folder), sources),
    }, "issues")


def _tree(spark, folder):
    runs = _runs(spark, folder)
    nodes = tree_ops.flatten(spark, runs)
    code = compiler.stored_code(tables.contract_sources(spark, folder))
    return nodes, code


def tree_nodes(spark, folder):
    nodes, _ = _tree(spark, folder)
    return nodes.select("contract_id", "source_path", "node_path", "node_type", "depth", "parent_type", "member", "src_off")


def tree_functions(spark, folder):
    nodes, code = _tree(spark, folder)
    return tree_ops.functions(nodes, code).select(
        "contract_id", "fn_path", "contract_name", "base_names", "name", "kind", "visibility", "payable", "modifiers", "line"
    )


def tree_external_calls(spark, folder):
    nodes, code = _tree(spark, folder)
    fns = tree_ops.functions(nodes, code)
    return tree_ops.external_calls(nodes, fns, code).select(
        "contract_id", "fn_path", "call_off", "member_name", "has_value", "line"
    )


def tree_cei_assignments(spark, folder):
    nodes, code = _tree(spark, folder)
    fns = tree_ops.functions(nodes, code)
    calls = tree_ops.external_calls(nodes, fns, code)
    return tree_ops.cei_assignments(nodes, calls, code).select("contract_id", "fn_path", "assign_off", "lhs_type", "line")


def tree_state_vars(spark, folder):
    nodes, _ = _tree(spark, folder)
    return tree_ops.state_vars(nodes)


# ---- functions, projects, interfaces and releases -----------------------------------

def function_risk(spark, folder):
    """Weaknesses of each text by the innermost function around them."""
    return by_function.function_risk(_audits(spark, folder))


def copied_weak_functions(spark, folder):
    """Function bodies with a late state update that several projects share."""
    return by_function.copied_weak_functions(DualAudit(_corpus(spark, folder)))


def _projects(spark, folder):
    session.configure(spark)
    return ProjectAudit(tables.project_files(spark, folder), tables.audit_patterns(spark, folder), tables.severity_weights(spark, folder))


def inherited_protection(spark, folder):
    """Guards and access bases that each contract of a project inherits, and bases no file defines."""
    return _projects(spark, folder).inherited_protection()


def call_chain_reentrancy(spark, folder):
    """Functions that update state after a helper has made an external call."""
    return _projects(spark, folder).call_chain_reentrancy()


def unseen_entry_points(spark, folder):
    """Functions of the compiler's interfaces that the text parser does not see; unusable interfaces are quarantined."""
    audit = DualAudit(_corpus(spark, folder))
    read = interfaces.parsed(tables.contract_interfaces(spark, folder), audit.corpus.contracts)
    unseen = interfaces.unseen_entry_points(interfaces.signatures(read), audit.definitions, audit.functions)
    return _published(spark, "interfaces", {"unseen": unseen, "quarantine": interfaces.quarantine(read)}, "unseen")


def answer_scans(spark, folder):
    """Answers to raw scan requests, published with their findings and the quarantine of rejected bodies."""
    session.configure(spark)
    scans = ScanAnswers(tables.scan_requests(spark, folder), tables.audit_patterns(spark, folder),
                        tables.severity_weights(spark, folder), tables.audit_keywords(spark, folder))
    return _published(spark, "scans", {"answers": scans.answers(), "findings": scans.findings(), "quarantine": scans.quarantine()}, "answers")


def audit_release(spark, folder):
    """Publish the tables of all three engines as one release, and count what is in it."""
    rows = release.audit_tables(_audits(spark, folder))
    releases = release.Releases(spark, session.work_dir(spark, "audits"))
    releases.publish(rows)
    return release.contents(spark, releases.current(), list(rows))
