"""Native Spark expressions that parse, validate and serialize JSON payloads in the JVM."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dqstream.schemas import TRANSACTION_SCHEMA, Columns, to_ddl

# Reported labels for the three types of schema error.
MALFORMED = "Malformed JSON"
MISSING_FIELDS = "Missing fields"
UNEXPECTED_FIELDS = "Unexpected fields"

# The corrupt record field, which is non-null when parsing fails.
UNPARSED = "_unread"

_STRING_TAG = "s"
_QUOTED_TOKEN = r"""(?s)(["'])((?:(?!\1)[^\\]|\\.)*+\1?)"""

_PLAIN_CHARACTER = r'[^"\\\x00-\x1f]'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
# Java regex uses a single table lookup for listed characters, but tests ranges sequentially.
_PLAIN_ASCII = re.escape(
    "".join(c for c in map(chr, range(0x20, 0x7F)) if c not in '"\\')
)
_ASCII_RUN = f"(?>[{_PLAIN_ASCII}]*)"
_OTHER_CHARACTER = rf"(?:{_ESCAPE}|[^\x00-\x7e])"
_STRING = f'"{_ASCII_RUN}(?>"|(?:{_OTHER_CHARACTER}{_ASCII_RUN})++")'
_NON_BLANK_STRING = rf'(?!"(?:[ "]|\\u0020)){_STRING}'
_PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
# Numbers for which a cast and the JSON parser are guaranteed to return the same value.
_SHORT_NUMBER = r"(?:0|-?[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?"

# Spark's JSON parser rounds numbers to doubles, and rejects numbers over 1,000 digits and keys
# over 50,000 characters. Payloads shorter than this cannot exceed either limit.
LONG_PAYLOAD_BYTES = 1000

_ANY_STRING = "|".join(rf"{q}[^{q}\\]*+(?:\\.[^{q}\\]*+)*+{q}" for q in "\"'")
_ANY_NUMBER = rf"(?>{_PLAIN_NUMBER}(?:[eE][-+]?[0-9]++)?|NaN|-?Infinity)"
_LONG_KEY = rf'"(?:{_PLAIN_CHARACTER}|{_ESCAPE}){{20000,}}+"(?=\s*+:)'
_LONG_KEY_PLACEHOLDER = "a long key"


def matches_expected_layout(text: Column) -> Column:
    """Check for exactly the expected keys, in order, with non-blank values of the right type.

    Most payloads match, so this single regex is a fast path that skips the costlier checks below.
    """
    patterns = {"string": _NON_BLANK_STRING, "double": _PLAIN_NUMBER}
    members = _members_pattern(
        {key: patterns[dtype] for key, dtype in TRANSACTION_SCHEMA.items()}
    )
    return text.rlike(rf"\A\{{{members}\}}\z")


def extract_simple_fields(text: Column, fields: Columns) -> Column:
    """Extract ``fields`` into a struct with a single regex, or return null if it does not match.

    The payload must have exactly the expected keys, in order, with values of the right type.
    Strings in ``fields`` must be ASCII without escapes, so a quote can be used as the delimiter.
    """
    capture = {"string": f'"({_ASCII_RUN})"', "double": f"({_SHORT_NUMBER})"}
    skip = {"string": _STRING, "double": _PLAIN_NUMBER}
    patterns = {
        key: (capture if key in fields else skip)[dtype]
        for key, dtype in TRANSACTION_SCHEMA.items()
    }
    groups = ["{", *(name for name in TRANSACTION_SCHEMA if name in fields)]
    backrefs = '"'.join(f"${i + 1}" for i in range(len(groups)))
    delimited = F.regexp_replace(
        text, rf"(?s)\A(?:(\{{){_members_pattern(patterns)}\}}\z|.*)", backrefs
    )

    def to_struct(parts: Column) -> Column:
        values = (
            parts[groups.index(key)].cast(dtype).alias(key)
            for key, dtype in fields.items()
        )
        return F.when(parts[0] == "{", F.struct(*values))

    return let(F.split(delimited, '"'), to_struct)


def _members_pattern(patterns: Mapping[str, str]) -> str:
    return ", ?".join(f'"{name}": ?{pattern}' for name, pattern in patterns.items())


def read_fields(text: Column, fields: Columns) -> Column:
    """Read typed top-level fields, tolerating single quotes and text after the object."""
    schema = to_ddl({**fields, UNPARSED: "string"})
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": UNPARSED})


def parse_preserving_numbers(
    text: Column, mark: Column, names: Iterable[str]
) -> Column:
    """Parse fields as strings, keeping each number verbatim and wrapped in ``mark``.

    ``mark`` is the text's ``hash_sentinel``. This is several times slower than ``read_fields``.
    """
    schema = to_ddl(dict.fromkeys([*names, UNPARSED], "string"))
    options = {"columnNameOfCorruptRecord": UNPARSED, "allowNonNumericNumbers": "false"}
    return F.from_json(_quote_numbers(_replace_long_keys(text), mark), schema, options)


def exact_text(value: Column, mark: Column) -> Column:
    """Strip sentinels from a ``parse_preserving_numbers`` field; non-strings become JSON text."""
    for delimiter in (F.concat(F.lit('"'), mark), F.concat(mark, F.lit('"')), mark):
        value = F.replace(value, delimiter)
    return value


def exact_number(value: Column, mark: Column) -> Column:
    """Cast a ``parse_preserving_numbers`` field to double; null unless it was a JSON number."""
    return F.when(value.startswith(mark), F.replace(value, mark).cast("double"))


def hash_sentinel(text: Column) -> Column:
    """Return the hash of ``text`` as a sentinel that will not occur in the text itself."""
    return F.md5(text)


def _replace_outside_strings(text: Column, token: str, replacement: Column) -> Column:
    """Replace ``token`` (group ``$2``) outside strings, anchoring each match to the last one."""
    pattern = rf"""(?s)\G((?:(?!{token})(?:{_ANY_STRING}|[^"']))*+)({token})"""
    return F.regexp_replace(text, F.lit(pattern), F.concat(F.lit("$1"), replacement))


def _quote_numbers(text: Column, mark: Column) -> Column:
    quoted = F.concat(F.lit('"'), mark, F.lit("$2"), mark, F.lit('"'))
    return _replace_outside_strings(text, rf"(?<![0-9]){_ANY_NUMBER}(?!\s*+:)", quoted)


def _replace_long_keys(text: Column) -> Column:
    shortened = _replace_outside_strings(
        text, _LONG_KEY, F.lit(f'"{_LONG_KEY_PLACEHOLDER}"')
    )
    return F.when(F.octet_length(text) >= LONG_PAYLOAD_BYTES, shortened).otherwise(text)


def _extract_unbounded_keys(text: Column) -> Column:
    """Extract a well-formed object's keys by parsing it as an array and taking even indices."""
    text = _quote_numbers(text, F.lit(""))
    for token, replacement in ((":", ","), (r"\{", "["), (r"\}", "]")):
        text = _replace_outside_strings(text, token, F.lit(replacement))
    return F.filter(F.from_json(text, "array<string>"), lambda _, index: index % 2 == 0)


def tag_strings(text: Column) -> Column:
    """Prefix every string in a JSON document with a type tag.

    Spark coerces any value read into a string field, so ``7`` and ``"7"`` are indistinguishable.
    After tagging they differ, because no other JSON type starts with the tag.
    """
    return F.regexp_replace(text, _QUOTED_TOKEN, f"$1{_STRING_TAG}$2")


def parse_tagged(tagged_text: Column, names: Iterable[str]) -> Column:
    """Parse fields from ``tag_strings`` output, keeping their JSON types distinguishable."""
    string_schema = dict.fromkeys(names, "string")
    fields = read_fields(
        tagged_text, {_STRING_TAG + name: "string" for name in string_schema}
    )
    return fields.cast(f"struct<{to_ddl(string_schema | {UNPARSED: 'string'})}>")


def is_string(tagged: Column) -> Column:
    """Check whether a tagged value was a JSON string."""
    return tagged.startswith(_STRING_TAG)


def is_number(tagged: Column) -> Column:
    """Check whether a tagged value was a number. Spark renders bare NaN and Infinity in quotes."""
    return tagged.rlike(r'\A[-0-9"]')


def string_value(tagged: Column) -> Column:
    """Return the untagged value of a JSON string, or null for any other type."""
    return F.when(is_string(tagged), F.substr(tagged, F.lit(len(_STRING_TAG) + 1)))


def read_fenced(text: Column) -> Column:
    """Strictly parse ``text`` as the first element of an array that ends with a sentinel object.

    Spark stops parsing after the first value, so it accepts trailing text. The sentinel is reached
    only if there is none, and a payload cannot forge its key. Numbers, NaN and Infinity are quoted
    first so that Spark's other spellings of infinity can be rejected.
    """
    quoted = _quote_numbers(_replace_long_keys(text), F.lit(""))
    document = F.concat(
        F.lit("["), quoted, F.lit(',{"'), hash_sentinel(text), F.lit('":0}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(document, "array<map<string,string>>", strict_options)


def object_keys(parsed: Column, text: Column) -> Column:
    """Return the distinct keys of ``read_fenced(text)``; null unless ``text`` is one object."""
    is_valid = (F.array_size(parsed) == 2) & F.map_contains_key(
        F.get(parsed, 1), hash_sentinel(text)
    )
    members = F.get(parsed, 0)
    keys = F.when(
        F.map_contains_key(members, _LONG_KEY_PLACEHOLDER),
        _extract_unbounded_keys(text),
    )
    return F.when(is_valid, F.array_distinct(keys.otherwise(F.map_keys(members))))


def distinct_keys(text: Column) -> Column:
    """Return the distinct keys of ``text``, or null unless it is exactly one JSON object.

    Short objects with only scalar values are validated by a single regex and skip ``read_fenced``.
    """
    ws = r"[ \t\r\n]*+"
    member = f"{ws}{_STRING}{ws}:{ws}(?>{_STRING}|{_PLAIN_NUMBER}|null|true|false){ws}"
    is_flat = text.rlike(rf"\A{ws}\{{{member}(?:,{member})*+\}}{ws}\z")
    is_short = F.octet_length(text) < LONG_PAYLOAD_BYTES
    fallback = let(read_fenced(text), lambda parsed: object_keys(parsed, text))
    return F.when(
        is_short & is_flat, F.array_distinct(F.json_object_keys(text))
    ).otherwise(fallback)


def expected_keys() -> Column:
    """Return the keys of a valid payload."""
    return F.split(F.lit(",".join(TRANSACTION_SCHEMA)), ",")


def missing_keys(keys: Column) -> Column:
    """Return the expected keys that are missing from ``keys``."""
    return F.array_except(expected_keys(), keys)


def unexpected_keys(keys: Column) -> Column:
    """Return the ``keys`` that are not in the transaction schema."""
    return F.array_except(keys, expected_keys())


def schema_error(keys: Column) -> Column:
    """Return the schema error message, if any. Missing keys take priority over unexpected ones."""

    def format_error(label: str, names: Column) -> Column:
        message = F.concat(F.lit(f"{label}: "), F.array_join(F.sort_array(names), ", "))
        return F.when(F.array_size(names) > 0, message)

    return F.coalesce(
        F.when(F.isnull(keys), MALFORMED),
        format_error(MISSING_FIELDS, missing_keys(keys)),
        format_error(UNEXPECTED_FIELDS, unexpected_keys(keys)),
    )


def evaluate_once(*columns: Column) -> Column:
    """Select named columns through a generator so that Catalyst evaluates them only once.

    Otherwise, it would inline an expensive parse into every filter that uses one of its results.
    """
    return F.inline(F.array(F.struct(*columns)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and only for rows that reach this branch.

    An intermediate column would do the same at the cost of an extra copy of every row.
    """
    return F.transform(F.array(value), func)[0]


def to_payload(*fields: Column | str) -> Column:
    """Serialize fields as a JSON object, keeping nulls to distinguish them from missing keys."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def transaction_payload() -> Column:
    """Serialize a stored transaction as JSON, leaving NaN and infinite amounts unquoted."""
    text = to_payload(*TRANSACTION_SCHEMA)
    unquoted = F.regexp_replace(text, '"amount":"(NaN|-?Infinity)"', '"amount":$1')
    return F.when(F.expr("abs(amount) >= double('Infinity')"), unquoted).otherwise(text)
