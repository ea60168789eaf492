"""Text expressions: single-space tokenisation and Python-style string quoting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SPACE = " "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(line) -> Column:
    """Every piece between single spaces, empty pieces included (``str.split(' ')``)."""
    return F.split(_col(line), SPACE, -1)


def tokens(line) -> Column:
    """The non-empty pieces of a line split at single spaces.

    Tabs, non-breaking spaces, case and punctuation are left alone, so tokens
    compare by exact code points.
    """
    return F.filter(split_pieces(line), lambda t: t != "")


def code_points(c) -> Column:
    """Length in Unicode code points (``char_length`` counts code points)."""
    return F.char_length(_col(c)).cast("long")


def is_blank_spaces(line) -> Column:
    """True when a line is empty or holds only U+0020 spaces."""
    return F.rtrim(_col(line)) == ""


# Unicode White_Space, the characters Python's str.isspace() accepts besides
# the four information separators U+001C..U+001F, which are added explicitly.
_UNICODE_BLANK = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]*$"


def is_blank_unicode(line) -> Column:
    """True when a line is empty or holds only Unicode white space."""
    return _col(line).rlike(_UNICODE_BLANK)


# Characters Python's str.isprintable() rejects: categories Cc, Cf, Cs, Co, Cn,
# Zl, Zp and Zs, except the ASCII space.
_NON_PRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def _escape_char(ch: Column) -> Column:
    cp = F.ascii(ch)  # code point of the (single) character
    hexed = F.lower(F.hex(cp))
    return (F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(hexed, 2, "0")))
            .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(hexed, 4, "0")))
            .otherwise(F.concat(F.lit("\\U"), F.lpad(hexed, 8, "0"))))


def python_str_repr(c) -> Column:
    """The text Python's ``repr`` gives for a ``str`` value.

    Single quotes unless the text holds a single quote and no double quote;
    backslash, the chosen quote, tab, newline and carriage return get their
    short escapes; other non-printable characters become ``\\xhh``, ``\\uhhhh``
    or ``\\Uhhhhhhhh``; printable non-ASCII characters stay as they are.
    """
    s = _col(c)
    use_double = (F.instr(s, "'") > 0) & (F.instr(s, '"') == 0)
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    body = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    body = F.when(use_double, body).otherwise(F.replace(body, F.lit("'"), F.lit("\\'")))
    for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        body = F.replace(body, F.lit(raw), F.lit(esc))
    per_char = F.array_join(
        F.transform(F.split(body, "", -1),
                    lambda ch: F.when(ch.rlike(_NON_PRINTABLE), _escape_char(ch)).otherwise(ch)),
        "")
    body = F.when(body.rlike(_NON_PRINTABLE), per_char).otherwise(body)
    return F.concat(quote, body, quote)


def pair_line(key, value) -> Column:
    """A ``(key, value)`` pair as Python prints a tuple of a str and an int or float."""
    return F.concat(F.lit("("), python_str_repr(key), F.lit(", "), _col(value).cast("string"),
                    F.lit(")"))


def float_pair_line(key, value) -> Column:
    """A ``(key, value)`` pair whose value is printed as Python prints a float."""
    return F.concat(F.lit("("), python_str_repr(key), F.lit(", "), python_float_repr(value),
                    F.lit(")"))


def _bind(value: Column, fn) -> Column:
    """Evaluate ``fn`` on ``value`` once, so a large expression does not repeat it."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def python_float_repr(c) -> Column:
    """The text Python's ``repr`` gives for a float, such as ``0.25``, ``1e-05`` or ``1e+16``.

    Starts from Spark's shortest decimal digits and re-places the decimal
    point the way Python does: fixed notation for decimal exponents -4 to 15,
    scientific notation with a two-digit signed exponent otherwise.
    """
    x = _col(c).cast("double")

    def split_parts(s):
        mag = F.regexp_replace(s, "^-", "")
        mantissa = F.substring_index(mag, "E", 1)
        int_part = F.substring_index(mantissa, ".", 1)
        frac = F.when(F.instr(mantissa, ".") > 0, F.substring_index(mantissa, ".", -1)).otherwise("")
        exp = F.when(F.instr(mag, "E") > 0, F.substring_index(mag, "E", -1).cast("int")).otherwise(0)
        return F.struct(F.startswith(s, F.lit("-")).alias("neg"),
                        F.concat(int_part, frac).alias("raw"),
                        (F.char_length(int_part) + exp).alias("point"))

    def normalise(p):
        stripped = F.regexp_replace(p["raw"], "^0+", "")
        lead = F.char_length(p["raw"]) - F.char_length(stripped)
        return F.struct(p["neg"].alias("neg"),
                        F.regexp_replace(stripped, "0+$", "").alias("d"),
                        (p["point"] - lead).alias("point"))

    def render(p):
        digits, point = p["d"], p["point"]
        n = F.char_length(digits)
        e10 = point - 1
        fixed = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                 .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
                 .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                                     F.substr(digits, point + 1))))
        exp_digits = F.abs(e10).cast("string")
        sci = F.concat(F.substring(digits, 1, 1),
                       F.when(n > 1, F.concat(F.lit("."), F.substr(digits, F.lit(2)))).otherwise(""),
                       F.lit("e"), F.when(e10 < 0, F.lit("-")).otherwise(F.lit("+")),
                       F.when(F.abs(e10) < 10, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits))
        body = F.when(n == 0, F.lit("0.0")).when((e10 >= -4) & (e10 < 16), fixed).otherwise(sci)
        return F.concat(F.when(p["neg"], F.lit("-")).otherwise(F.lit("")), body)

    text = _bind(_bind(_bind(x.cast("string"), split_parts), normalise), render)
    return (F.when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .otherwise(text))
