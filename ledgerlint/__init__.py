"""ledgerlint: corpus-scale Solidity source audits on Spark.

A table of submitted contract texts becomes tables of lines, brace blocks,
contract definitions, functions, modifiers and role variables; three rule sets
(a line-regex reentrancy scanner, a dual structural + line reentrancy scanner
and an access-control auditor) run over them as DataFrame joins, windows and
aggregations, and produce deduplicated findings, severity summaries, 0-100
scores, pattern checklists and corpus-level reports, in batch or continuously.
"""

__version__ = "0.1.0"
