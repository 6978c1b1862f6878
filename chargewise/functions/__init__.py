"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from chargewise.functions.codes import category, contains_code, single_code
from chargewise.functions.numeric import all_digits, all_valid, first_invalid, to_number

__all__ = [
    "all_digits", "all_valid", "category", "contains_code", "first_invalid",
    "single_code", "to_number",
]
