"""Column-level helpers."""

from vellum.functions.columns import fill_blank, flag_above, flag_contains, magnitude, rescale
from vellum.functions.hashing import poisson_one, uniform
from vellum.functions.text import TOKEN_PATTERN, fold_ascii, tokens

__all__ = [
    "TOKEN_PATTERN",
    "fill_blank",
    "flag_above",
    "flag_contains",
    "fold_ascii",
    "magnitude",
    "poisson_one",
    "rescale",
    "tokens",
    "uniform",
]
