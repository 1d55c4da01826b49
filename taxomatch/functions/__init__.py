"""Column expressions: cleaning, code parsing, KSIC expansion and vectors."""

from taxomatch.functions.ipc import code_prefixes, normalize_ipc, parse_ipc_list, subclass_of
from taxomatch.functions.ksic import expand_ksic_cell, pad_code, pattern_to_prefix
from taxomatch.functions.text import WS, clean_text, safe_name, strip_ws, text_key
from taxomatch.functions.vectors import dot, is_finite_vector, l2_normalize, norm, round_score, zeros

__all__ = [
    "WS",
    "clean_text",
    "code_prefixes",
    "dot",
    "expand_ksic_cell",
    "is_finite_vector",
    "l2_normalize",
    "norm",
    "normalize_ipc",
    "pad_code",
    "parse_ipc_list",
    "pattern_to_prefix",
    "round_score",
    "safe_name",
    "strip_ws",
    "subclass_of",
    "text_key",
    "zeros",
]
