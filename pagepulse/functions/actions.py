"""Tokenising user-action lines.

A user-action line holds six space-separated fields:
``date epoch_ms userid pageid plate behavior``.  Trailing spaces are removed
and the rest is split at every single space, keeping empty tokens between
adjacent spaces (a doubled space shifts the later fields).  Tokens after the
sixth are ignored.  The text 'null' is an ordinary value.

A line is rejected with reason 'tokens' when it has fewer than six tokens
(an empty line has one) and, for the typed form, with reason 'timestamp'
when token 2 is not an optional sign followed by ASCII digits within the
bigint range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 6

# Names of the six fields, in line order.
FIELD_NAMES = ("date", "timestamp", "userid", "pageid", "plate", "behavior")

# Optional sign then ASCII digits, anchored at both ends of the token.
LONG_TEXT = r"^[+-]?[0-9]+\z"


def action_tokens(line: Column) -> Column:
    """array<string> of the line's tokens."""
    return F.split(F.rtrim(line), " ", -1)


def token(tokens: Column, n: int) -> Column:
    """The n-th token, 1-based; NULL when the line is shorter."""
    return F.get(tokens, n - 1)


def is_long_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits within bigint range.

    The pattern test comes first because a plain cast also accepts
    surrounding whitespace such as a leading tab.
    """
    return text.rlike(LONG_TEXT) & text.try_cast("bigint").isNotNull()


def action_reject_reason(tokens: Column, typed: bool = True) -> Column:
    """'tokens', 'timestamp' or NULL for an accepted line.

    With ``typed=False`` only the token count is checked, as the positional
    filters do.  A NULL line has no tokens.
    """
    reason = F.when(tokens.isNull() | (F.size(tokens) < FIELD_COUNT), F.lit("tokens"))
    if typed:
        reason = reason.when(~is_long_text(token(tokens, 2)), F.lit("timestamp"))
    return reason
