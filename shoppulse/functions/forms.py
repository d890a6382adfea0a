"""Form-encoded request bodies: field extraction and strict decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_FIELD = "logString"

# A '%' not followed by two hex digits.
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
# Maximal runs of escapes; each run must decode to valid UTF-8 on its own,
# exactly as a form decoder turns each run into bytes and then text.
_ESCAPE_RUN = r"((?:%[0-9A-Fa-f]{2})+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_field(body, name: str = LOG_FIELD) -> Column:
    """Raw value of the first form field called ``name`` (case-sensitive).

    Fields are split on '&' and the name is the text before the first '='.
    A field without '=' has the empty value; null when the field is absent.
    """
    b = _col(body)
    # Bodies mostly begin with the field; only the others need a pattern search.
    leading = F.substring(F.substring_index(b, "&", 1), len(name) + 2, 1 << 30)
    present = b.rlike(f"(^|&){name}(=|&|$)")
    value = F.regexp_extract(b, f"(?:^|&){name}(=[^&]*)?(?:&|$)", 1)
    return F.when(b.startswith(f"{name}="), leading).when(present, F.substring(value, 2, 1 << 30))


def decode_problem(raw, decoded=None) -> Column:
    """'no_log_field', 'bad_encoding' or null for a raw field value; ``decoded`` is what ``try_url_decode`` makes of it.

    The decoder refuses most bad escapes, but takes signs and digits of other
    scripts for hex digits, and puts U+FFFD for bytes that are not UTF-8. Only
    values with such signs are searched for the fault itself.
    """
    r = _col(raw)
    d = F.try_url_decode(r) if decoded is None else _col(decoded)
    lenient = r.contains("%+") | r.contains("%-") | (F.octet_length(r) != F.char_length(r))
    runs = F.regexp_extract_all(r, F.lit(_ESCAPE_RUN), 1)
    utf8_ok = F.forall(runs, lambda run: F.is_valid_utf8(F.unhex(F.replace(run, F.lit("%"), F.lit(""))).cast("string")))
    return (
        F.when(r.isNull(), F.lit("no_log_field"))
        .when(d.isNull(), F.lit("bad_encoding"))
        .when(lenient & r.rlike(_BAD_ESCAPE), F.lit("bad_encoding"))
        .when(d.contains("\ufffd") & ~utf8_ok, F.lit("bad_encoding"))
    )


def form_decode(raw) -> Column:
    """Form-decode a field value: '+' is a space, %XX are UTF-8 bytes.

    Null when the value is null, an escape is malformed or cut, or the bytes
    are not valid UTF-8. Text that needs no decoding passes unchanged.
    """
    decoded = F.try_url_decode(_col(raw))
    return F.when(decode_problem(raw, decoded).isNull(), decoded)


def may_contain(body, word: str) -> Column:
    """False only when the decoded form body cannot contain ``word`` anywhere, even inside JSON.

    A decoded character comes from itself or from its %XX escape, and a JSON
    string can also spell it with a backslash escape. So unless the body has
    the word literally, an escape of one of its letters, or a backslash, no
    log in it can hold the word. The test is a plain scan, much cheaper than
    decoding and parsing, and it never drops a row that could match.
    """
    b = _col(body)
    letters = sorted({f"{ord(ch):02x}" for ch in word})
    escapes = "|".join(letters + ["5c"])
    return b.contains(word) | b.contains("\\") | b.rlike(f"(?i)%({escapes})")
