"""Text helpers: Unicode trimming, id resolution and product-list tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# An id typed as text: ASCII digits, optionally followed by '.' and only zeros.
_ID_PATTERN = r"^([0-9]+)(\.0*)?$"


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; case and inner spaces stay.

    ``F.trim`` only removes ASCII spaces, which leaves tabs and no-break spaces.
    """
    col = F.col(c) if isinstance(c, str) else c
    # the quicker trim is enough where visible ASCII is then at both ends
    text = F.trim(col)
    enough = F.left(text, F.lit(1)).between("!", "~") & F.right(text, F.lit(1)).between("!", "~")
    return F.when(enough, text).otherwise(F.btrim(col, F.lit(UNICODE_SPACES)))


def resolve_id(c: Column | str) -> Column:
    """Natural key typed as text -> long, or NULL when it does not resolve.

    ``' 5001 '``, ``'5001'`` and ``'5001.0'`` all give 5001; ``'abc'``,
    ``'#N/A'``, ``'-'``, ``'5001.5'`` and numbers beyond a long give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    number = col.try_cast("long")
    # most ids are plain digits, which need no pattern; text of another shape
    # extracts as '', which casts to NULL
    plain = (number >= 0) & (number.cast("string") == col)
    return F.when(plain, number).otherwise(F.regexp_extract(trim_unicode(col), _ID_PATTERN, 1).try_cast("long"))


def product_tokens(c: Column | str) -> Column:
    """Array of trimmed product names from a comma-separated list.

    Empty pieces are kept (``'A,,B'`` holds ``''``); a NULL list gives NULL,
    which ``explode`` turns into no rows.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(col, ",", -1), lambda t: F.btrim(t, F.lit(UNICODE_SPACES)))
