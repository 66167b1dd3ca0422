"""Text cleaning for calendar payloads and fields, as native Spark expressions.

All functions take and return Columns, so they run inside whole-stage
codegen with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is '<' followed by a letter, '/' or '!', up to the next '>'.
TAG_PATTERN = r"<[A-Za-z/!][^>]*>"

# Named character entities that are decoded, with their characters.
NAMED_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "nbsp": "\xa0", "amp": "&"}

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _numeric_entity(digits: Column, base: int) -> Column:
    """The character of a code point written in digits, U+FFFD where there is none."""
    short = F.regexp_replace(digits, "^0+", "")
    point = F.when(F.length(short).between(1, 7), F.conv(short, base, 10).cast("int"))
    valid = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    known = F.when(valid, point).otherwise(0xFFFD)
    return F.decode(F.unhex(F.lpad(F.hex(known), 8, "0")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities, each once: '&amp;lt;' becomes '&lt;', not '<'."""
    entity = r"^(#[0-9]+|#[xX][0-9A-Fa-f]+|" + "|".join(NAMED_ENTITIES) + ");"
    named = F.create_map(*[F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair])

    def decoded(part: Column) -> Column:
        name = part["name"]
        char = (F.when(name.rlike("^#[xX]"), _numeric_entity(F.substring(name, 3, 1 << 30), 16))
                .when(name.startswith("#"), _numeric_entity(F.substring(name, 2, 1 << 30), 10))
                .otherwise(F.try_element_at(named, name)))
        rest = F.substring(part["text"], F.length(name) + 2, F.length(part["text"]))
        return F.when(name == "", F.concat(F.lit("&"), part["text"])).otherwise(F.concat(char, rest))

    parts = F.split(text, "&")
    # The entity that each part begins with is looked for once.
    found = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda part: F.struct(
        F.regexp_extract(part, entity, 1).alias("name"), part.alias("text")))
    return F.concat(parts[0], F.array_join(F.transform(found, decoded), ""))


def strip_html(value: Column, is_string: Column) -> Column:
    """Clean one field of markup.

    Missing, null or non-string values give ''. A string containing '<' loses
    every tag and has its entities decoded, without trimming. Any other string
    is trimmed of Unicode white space and keeps its entities.
    """
    return (
        F.when(value.isNull() | ~F.coalesce(is_string, F.lit(False)), F.lit(""))
        .when(value.contains("<"), decode_entities(F.regexp_replace(value, TAG_PATTERN, "")))
        .otherwise(F.regexp_replace(value, _EDGE_SPACE, ""))
    )


# Literal repairs that turn a JavaScript object literal into JSON, in order.
# The keys and values quoted are letters or underscores followed by digits,
# such as day keys like jan1. The repairs ignore string boundaries.
UNQUOTED_KEY = r"\b([a-zA-Z_]+[0-9]+)\s*:"
UNQUOTED_VALUE = r"(:\s*)([a-zA-Z_]+[0-9]+)\b"


def repair_js(body: Column) -> Column:
    """Apply the literal JavaScript-to-JSON repairs to a page body.

    1. keep from the first '{' to the last '}' when both exist in that order;
    2. replace every 'undefined' with 'null';
    3. quote keys like ``jan1:``; 4. quote values like ``: jan1``.
    """
    first = F.instr(body, "{")
    last = F.length(body) - F.locate("}", F.reverse(body)) + 1
    has_object = (first > 0) & (F.locate("}", F.reverse(body)) > 0) & (last > first)
    cut = F.when(has_object, F.substring(body, first, last - first + 1)).otherwise(body)
    no_undefined = F.replace(cut, F.lit("undefined"), F.lit("null"))
    keys_quoted = F.regexp_replace(no_undefined, UNQUOTED_KEY, '"$1":')
    return F.regexp_replace(keys_quoted, UNQUOTED_VALUE, '$1"$2"')


# A JSON string literal (matched possessively, so long strings do not
# recurse in the regex engine), or a comma that only white space separates from a
# closing bracket. Replacing matches with the string (group 1) and the
# bracket (group 2) drops trailing commas outside strings only.
_STRING_OR_TRAILING_COMMA = r'("(?:[^"\\]++|\\.)*+")|,(\s*+[}\]])'


def strip_trailing_commas(text: Column) -> Column:
    """Remove commas before a closing '}' or ']', leaving string contents alone."""
    return F.regexp_replace(text, _STRING_OR_TRAILING_COMMA, "$1$2")


# A JSON string, or a JSON number that is a whole value outside strings.
_STRING_OR_NUMBER = (r'("(?:[^"\\]++|\\.)*+")|'
                     r"(?<![\w$.+-])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![\w$.+-]|\s*+:)")
# A character that JSON text cannot hold.
_MARK = "\x01"


def quote_numbers(text: Column) -> Column:
    """Turn JSON numbers into strings, so that decoding keeps their spelling (1.50, 1e3)."""
    # Every match ends in a mark and holds one between its two groups. A string is followed by
    # both, which go; those around a number become its quotes.
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    quoted = F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))
    return F.when(text.contains(_MARK), text).otherwise(quoted)


# ASCII white space, trimmed from cells and lines with plain trim.
WHITESPACE = " \t\n\r\f\u000b"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing ASCII white space (a cheap, regex-free trim)."""
    return F.trim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return text.isNull() | (F.length(trim_space(text)) == 0)
