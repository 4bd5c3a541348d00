"""Text clean-up: white space stripping and title case of place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.missing import missing_to_null

# White space as Python's str.isspace() sees it: ASCII white space, the
# information separators 0x1c-0x1f, NEL and every Unicode space separator
# (no-break space included).
SPACE_CLASS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
_EDGE_SPACE = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strip_space(c: Column | str) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Every other letter becomes lower case; non-letters stay as they are, so
    'ashcombe-on-lea' gives 'Ashcombe-On-Lea' and "mar'ell" gives "Mar'Ell".
    The case of the input doesn't matter: letters are folded through upper
    case first, so 'ß' and 'SS' meet.  Accents written as marks of their own
    belong to their letter.
    """
    runs = F.regexp_extract_all(F.upper(c), F.lit(r"\p{L}[\p{L}\p{M}]*|[^\p{L}]+"), 0)
    cased = F.transform(runs, lambda r: F.concat(F.substring(r, 1, 1), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cased, "")


def normalize_city(c: Column | str) -> Column:
    """City name stripped and title-cased; NULL when missing."""
    return title_case(strip_space(missing_to_null(c)))
