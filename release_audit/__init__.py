"""Contract-driven audits of datasets that are republished again and again.

A release arrives as text. The library types it by a data contract while
counting every repair, evaluates every rule in one pass, routes rows to a
clean or a quarantine table, and compares the release with the one before it.
Everything is a lazy Spark DataFrame built from built-in functions.
"""

from release_audit.contract import Contract, load_contracts

__all__ = ["Contract", "load_contracts"]
