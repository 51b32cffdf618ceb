"""Data-quality validation and source-to-target reconciliation on Spark."""

import sys

from pyspark import cloudpickle

from rowproof.audit.figures import LoadedTables
from rowproof.audit.reconciliation import (
    reconcile,
    reconcile_each_load,
    require_all_passed,
)
from rowproof.audit.sql_checks import run_sql_checks
from rowproof.errors import QualityError
from rowproof.operators.catalog import read_rules
from rowproof.operators.rules import Rule, Unique
from rowproof.operators.validation import Validation, validate
from rowproof.orders import OrderPolicy

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LoadedTables",
    "OrderPolicy",
    "QualityError",
    "Rule",
    "Unique",
    "Validation",
    "read_rules",
    "reconcile",
    "reconcile_each_load",
    "require_all_passed",
    "run_sql_checks",
    "validate",
]
