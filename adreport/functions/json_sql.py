"""Strict, lossless JSON parsing with Spark's VARIANT type.

Spark's built-in casts are lenient: they coerce ``"7"`` to a number, ``1.5`` to the integer 1 and
numbers to strings. These expressions return null for any value that is not of the expected JSON type.

Each function takes and returns SQL expression strings. A record parser has thousands of nodes; a SQL
string reaches the JVM in one Py4J call, whereas the Column API needs several calls per node.
"""

from __future__ import annotations

from adreport.functions.sql_text import let

# VARIANT stores wide numbers (those with an exponent or more than 38 digits) as binary floats. To
# preserve their precision, ``parse`` boxes each one in an object whose only key is BOXED_NUMBER and
# whose value is the number in plain notation. The key starts with a noncharacter, which Unicode
# reserves for internal use. Source keys that start with this marker are escaped with a second one
# during parsing, so input data can never be mistaken for a boxed number.
MARKER = "\ufdd0"
BOXED_NUMBER = f"{MARKER}number"
_BOX_START = f'{{"{BOXED_NUMBER}":"'
_BOX_END = '"}'

# Zero-padding limits above which a number stays in scientific notation; its value is the same either way.
# Boxing uses the first. ``to_plain_string`` uses the second, beyond which a row is too large to store.
_MAX_BOXED_ZEROS = 1_000
_MAX_EXPANDED_ZEROS = 128 << 20

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NARROW_NUMBER = r"-?[0-9.]{1,38}+(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
# A cheap pre-check that can give false positives inside strings, and the exact pattern, which skips them.
_MAY_HAVE_WIDE_NUMBER = r"[0-9](?:[0-9.]{38}|[eE][-+]?[0-9]++\s*+(?:[,\]}]|\z))"
_UP_TO_WIDE_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_NARROW_NUMBER})*+)({_NUMBER})'
_REST_OF_NAME = r'(?:[^"\\]++|\\.)*+"\s*+:'
_SOURCE_MARKER = rf'(?<!\\)"(?=(?:{MARKER}|\\u(?i:fdd0)){_REST_OF_NAME})'
_ESCAPE_MARKER = rf'(?<!\\)"{MARKER}(?={_REST_OF_NAME})'
_BOXED_NUMBER_PATTERN = rf'\{{"{BOXED_NUMBER}":"([^"]*+)"\}}'
# This control character never appears unescaped in valid JSON, so it is a safe delimiter.
_SPLIT_DELIMITER = r"\u0001"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE = r"(?:Z|[-+][0-9]{2}:[0-9]{2})"


def _expand_exponent(number: str, max_zeros: int) -> str:
    """Convert a JSON number string to plain notation and strip redundant zeros."""
    parts = f"""named_struct(
        'sign', IF(startswith({number}, '-'), '-', ''),
        'digits', replace(regexp_extract({number}, '([0-9.]+)'), '.', ''),
        'point', length(regexp_extract({number}, '([0-9]+)'))
            + coalesce(try_cast(regexp_extract({number}, '[eE](.+)') AS DOUBLE), 0))"""
    point_pos = "CAST(parts.point AS INT)"
    padded = f"""concat(
        repeat('0', 1 - {point_pos}), parts.digits, repeat('0', {point_pos} - length(parts.digits)))"""
    decimal_text = (
        f"overlay({padded} PLACING '.' FROM greatest({point_pos}, 1) + 1 FOR 0)"
    )
    trimmed = f"regexp_replace(trim(TRAILING '0' FROM {decimal_text}), '^0+(?=[0-9])|[.]$', '')"
    expanded = f"""CASE
        WHEN trim(BOTH '0' FROM parts.digits) = '' THEN '0'
        WHEN abs(parts.point) > {max_zeros} + length(parts.digits) THEN lower({number})
        ELSE concat(parts.sign, {trimmed})
    END"""
    return let("parts", parts, expanded)


def _box_wide_numbers(text: str) -> str:
    segments = f"split(regexp_replace({text}, r'{_UP_TO_WIDE_NUMBER}', '$1{_SPLIT_DELIMITER}$2{_SPLIT_DELIMITER}'), '{_SPLIT_DELIMITER}')"
    boxed_number = f"concat('{_BOX_START}', {_expand_exponent('piece', _MAX_BOXED_ZEROS)}, '{_BOX_END}')"
    boxed_json = f"array_join(transform({segments}, (piece, n) -> IF(n % 2 = 1, {boxed_number}, piece)), '')"
    needs_boxing = f"{text} RLIKE r'{_MAY_HAVE_WIDE_NUMBER}' AND NOT contains({text}, '{_SPLIT_DELIMITER}')"
    return f"IF({needs_boxing}, {boxed_json}, {text})"


def _escape_markers(text: str) -> str:
    needs_escaping = " OR ".join(
        f"contains({text}, r'{prefix}')" for prefix in (MARKER, r"\uf", r"\uF")
    )
    return f"""IF({needs_escaping}, regexp_replace({text}, r'{_SOURCE_MARKER}', '"{MARKER}'), {text})"""


def parse(text: str, exact_numbers: bool = True) -> str:
    """Parse ``text`` into a document for ``get_value``; return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    parsed as the first element of an array whose second element must be the text's own checksum.

    If ``exact_numbers`` is false, numbers are only boxed when the parser rejects the original text,
    which happens for very long numbers. Both modes accept the same inputs.
    """

    def parse_strict(value: str) -> str:
        return let(
            "parsed",
            f"try_parse_json(concat('[', {value}, ',', xxhash64({text}), ']'))",
            f"IF(try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text}), parsed, NULL)",
        )

    exact_document = parse_strict(_box_wide_numbers("escaped"))
    document = (
        exact_document
        if exact_numbers
        else f"coalesce({parse_strict('escaped')}, {exact_document})"
    )
    return let("escaped", _escape_markers(text), document)


def get_value(
    document: str, name: str | None = None, data_type: str = "variant"
) -> str:
    """Return the root value of a parsed document, or its top-level field ``name`` if given."""
    path = f"$[0].{name}" if name else "$[0]"
    return f"try_variant_get({document}, '{path}', '{data_type}')"


def member(value: str, name: str, data_type: str = "variant") -> str:
    """Extract an object's field. A missing field gives SQL null, and a JSON null gives a VARIANT null."""
    return f"try_variant_get({value}, '$.{name}', '{data_type}')"


def is_object(value: str) -> str:
    """Check for a JSON object. Only objects cast to the probe struct, and only boxed numbers populate it."""
    probe = f"try_cast({value} AS STRUCT<`{BOXED_NUMBER}`: STRING>)"
    return f"({probe} <=> named_struct('{BOXED_NUMBER}', CAST(NULL AS STRING)))"


def items(value: str) -> str:
    """Return an array's elements, or null for any other value."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def _unescape_name(name: str) -> str:
    return f"IF(startswith({name}, '{MARKER}'), substring({name}, 2), {name})"


def members(value: str) -> str:
    """Return an object as a map from field name to value, or null for any other value."""
    map_expr = (
        f"IF({is_object(value)}, try_cast({value} AS MAP<STRING, VARIANT>), NULL)"
    )
    return f"transform_keys({map_expr}, (held_name, unused) -> {_unescape_name('held_name')})"


def member_names(value: str) -> str:
    """Return an object's field names without copying its values, or null for a non-object."""
    names = f"map_keys(try_cast({value} AS MAP<STRING, STRUCT<>>))"
    return f"IF({is_object(value)}, transform({names}, held_name -> {_unescape_name('held_name')}), NULL)"


def kind(value: str) -> str:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    type_names = "map('ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    type_name = f"coalesce({type_names}[substring_index(schema_of_variant({value}), '<', 1)], 'number')"
    return f"CASE WHEN {is_object(value)} THEN 'object' WHEN {value} IS NOT NULL THEN {type_name} END"


def unbox_numbers(text: str) -> str:
    """Reverse the number boxing and key escaping applied by ``parse`` in a JSON string."""
    unboxed = f"regexp_replace(boxed, r'{_BOXED_NUMBER_PATTERN}', '$1')"
    unescaped = f"""regexp_replace({unboxed}, r'{_ESCAPE_MARKER}', '"')"""
    return let("boxed", text, f"IF(contains(boxed, '{MARKER}'), {unescaped}, boxed)")


def json_text(value: str) -> str:
    """Serialize a value to JSON, with full numeric precision and no redundant zeros."""
    return unbox_numbers(f"to_json({value})")


def to_plain_string(scalar: str) -> str:
    """Like ``json_text``, but write numbers in plain notation even if that takes many zeros."""
    expanded = _expand_exponent("written", _MAX_EXPANDED_ZEROS)
    return let(
        "written",
        json_text(scalar),
        f"IF(written RLIKE '^[-0-9.]+e', {expanded}, written)",
    )


def as_string(value: str) -> str:
    """Extract a JSON string. Casting through BINARY rejects all other JSON types."""
    return f"CAST(try_cast({value} AS BINARY) AS STRING)"


def _number_text(value: str) -> str:
    """Serialize a value for a cast that only numbers pass. Nulls bypass it, as failed casts are slow."""
    return f"IF(is_variant_null({value}), NULL, {json_text(value)})"


def as_long(value: str) -> str:
    """Parse a 64-bit integer in any notation, such as 5, 5.0 or 0.5e1."""
    return f"try_cast({_number_text(value)} AS BIGINT)"


def as_decimal(value: str) -> str:
    """Parse a number of magnitude below 1e20 as a decimal, rounded half-up to 18 places.

    A number still in scientific notation either underflows or overflows, depending on the sign of its
    exponent. It is handled separately because casting it would expand all of its zeros.
    """
    zero_or_null = "IF(written RLIKE '^[-0-9.]+e-', '0', NULL)"
    text = let(
        "written",
        _number_text(value),
        f"IF(contains(written, 'e'), {zero_or_null}, written)",
    )
    return f"try_cast({text} AS DECIMAL(38, 18))"


def loses_precision(number: str) -> str:
    """Check whether the number has more decimal places than ``as_decimal`` preserves."""
    return f"({json_text(number)} RLIKE '[.][0-9]{{19}}|e-')"


def as_timestamp(value: str) -> str:
    """Parse an ISO 8601 date or timestamp, truncated to microseconds. Defaults to the session time zone."""
    pattern = rf"^{_DATE}(?:{_TIME}{_ZONE}?)?\z"
    return f"try_cast(regexp_extract({as_string(value)}, r'{pattern}', 0) AS TIMESTAMP)"


def has_timezone(value: str) -> str:
    """Check whether a valid date or timestamp string has an explicit time zone."""
    return rf"(substring({as_string(value)}, 20) RLIKE r'{_ZONE}\z')"
