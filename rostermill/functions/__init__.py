"""Column functions: text rules, phone parsing, GUID text and predicates."""

from rostermill.functions.guid import guid_text
from rostermill.functions.phones import (
    fixed_width_number,
    is_rejected_phone,
    parse_phone,
    to_bigint,
)
from rostermill.functions.predicates import any_equals, flag_clear, is_present
from rostermill.functions.text import (
    capitalize_first,
    concat_text,
    contains_ci,
    position_of,
    text_key,
    trimmed_length,
)

__all__ = [
    "any_equals", "capitalize_first", "concat_text", "contains_ci", "fixed_width_number",
    "flag_clear", "guid_text", "is_present", "is_rejected_phone", "parse_phone",
    "position_of", "text_key", "to_bigint", "trimmed_length",
]
