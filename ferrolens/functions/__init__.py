"""Column expressions shared by the operators."""

from ferrolens.functions.numeric import band_floor, is_number, safe_ratio, valid_number
from ferrolens.functions.text import first_word, norm, strip_blank

__all__ = ["band_floor", "first_word", "is_number", "norm", "safe_ratio",
           "strip_blank", "valid_number"]
