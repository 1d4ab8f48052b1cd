"""Column -> Column building blocks shared by the jobs."""

from strata.functions.text import (
    characters, fold_case, canonical_term, tokens_delimiters, tokens_space,
    tokens_whitespace, word_terms,
)
from strata.functions.fields import (
    fixed_field, join_fields, signed_int, digits_int, wall_clock,
)
from strata.functions.money import annualize, currency_amount, whole_dollars
from strata.functions.json import decode_json, encode_json
from strata.functions.ids import source_row_id
