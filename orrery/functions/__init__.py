"""Column expressions built only from Spark SQL built-ins, so they stay in generated code."""

from orrery.functions.hashing import unit_hash
from orrery.functions.text import clean_number, strip_quotes_trim
from orrery.functions.vectors import array_sum, cosine, dot, l2_norm, mat_vec

__all__ = ["unit_hash", "clean_number", "strip_quotes_trim", "array_sum", "cosine", "dot",
           "l2_norm", "mat_vec"]
