"""Format-preserving pseudonymization of PII in text, using only native Spark expressions.

A value that passes its format's validation is replaced by another valid value in the same format.
The replacement is a keyed permutation, so equal values get the same pseudonym across documents,
distinct values never collide, and no lookup table or shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.llm.feistel import Feistel, let

# The 73,049 days from 1900 to 2099, factored into one radix per half of the Feistel network.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Valid SSNs have an area from 001 to 899 (excluding 666) and a non-zero group and serial.
_SSN_RADICES = (898, 99, 9999)
# The start and size of the ranges of one-, two- and three-digit octets.
_OCTET_RANGE_STARTS = (0, 10, 100)
_OCTET_COUNTS = (10, 90, 156)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _replace_digits(template: Column, digits: Column) -> Column:
    """Replace the digits in ``template`` with ``digits``, in order."""

    def replace_digit(new_digits: Column, char: Column, index: Column) -> Column:
        digit_pos = F.length(_extract_digits(F.left(template, index + 1)))
        return F.when(
            char.between("0", "9"), F.substring(new_digits, digit_pos, 1)
        ).otherwise(char)

    chars = F.regexp_extract_all(template, F.lit("."), 0)
    new_chars = let(
        digits,
        lambda new_digits: F.transform(
            chars, lambda char, i: replace_digit(new_digits, char, i)
        ),
    )
    return F.array_join(new_chars, "")


def _luhn_remainder(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
    return (
        F.aggregate(weighted, F.lit(0), lambda acc, n: acc + n + (n > 9).cast("int"))
        % 10
    )


def _iban_remainder(country: Column, check_digits: Column, account: Column) -> Column:
    chars = F.regexp_extract_all(
        F.concat(account, country, check_digits), F.lit("[^ ]"), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10))
    return F.aggregate(
        numbers, F.lit(0), lambda acc, n: F.concat(acc, n).cast("int") % 97
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Permute a card number, preserving the network digit and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    network = F.substring(digits, 1, 1)
    account = F.substring(digits, 2, F.length(digits) - 2)
    payload = F.concat(
        network, cipher.permute_decimal(account, F.concat(F.lit("card"), network))
    )
    card_number = let(
        payload,
        lambda x: F.concat(x, F.pmod(-_luhn_remainder(F.concat(x, F.lit("0"))), 10)),
    )
    return F.when(_luhn_remainder(digits) == 0, _replace_digits(value, card_number))


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Permute an IBAN, preserving the country code and letters and recomputing the check digits."""
    country = value.substr(1, 2)
    check_digits = value.substr(3, 2)
    account = F.substr(value, F.lit(5))
    digits = cipher.permute_decimal(
        _extract_digits(account), F.concat(F.lit("iban"), country)
    )

    def build_iban(new_account: Column) -> Column:
        remainder = _iban_remainder(country, F.lit("00"), new_account)
        return F.format_string("%s%02d%s", country, 98 - remainder, new_account)

    is_valid = _iban_remainder(country, check_digits, account) == 1
    return F.when(is_valid, let(_replace_digits(account, digits), build_iban))


def _pseudonymize_us_phone(value: Column, cipher: Feistel) -> Column:
    """Permute the ten national digits, so a number maps the same way with or without +1."""
    digits = _extract_digits(value)
    national = cipher.permute_decimal(F.right(digits, F.lit(10)), F.lit("phone1"))
    return _replace_digits(
        value, F.concat(F.left(digits, F.length(digits) - 10), national)
    )


def _pseudonymize_international_phone(value: Column, cipher: Feistel) -> Column:
    """Permute a phone number, preserving the two-digit country or region prefix."""
    prefix = _extract_digits(value).substr(1, 2)
    suffix = F.substr(_extract_digits(value), F.lit(3))
    permuted = cipher.permute_decimal(suffix, F.concat(F.lit("phone"), prefix))
    return _replace_digits(value, F.concat(prefix, permuted))


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute an SSN within the valid area, group and serial ranges."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(cipher.permute(ranks, F.lit(list(_SSN_RADICES)), F.lit("ssn")), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    range_starts, radices = (
        F.transform(
            octets, lambda octet: F.element_at(F.lit(list(lookup)), F.length(octet))
        )
        for lookup in (_OCTET_RANGE_STARTS, _OCTET_COUNTS)
    )
    ranks = F.zip_with(
        octets.cast("array<int>"), range_starts, lambda octet, start: octet - start
    )
    in_range = F.zip_with(
        ranks, radices, lambda rank, radix: (rank >= 0) & (rank < radix)
    )
    permuted = cipher.permute(ranks, radices, F.regexp_replace(value, "[0-9]", "i"))
    new_octets = F.zip_with(
        permuted, range_starts, lambda rank, start: (rank + start).cast("string")
    )
    return F.when(F.array_min(in_range), F.array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Map a date to another valid date, consistently across the three supported formats."""
    high_radix, low_radix = _DAY_RADICES
    start_date = F.lit(_FIRST_DAY).cast("date")
    iso_date = F.regexp_replace(value, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    iso_date = F.regexp_replace(iso_date, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    day_offset = F.datediff(iso_date.try_cast("date"), start_date)
    ranks = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
    new_date = let(
        cipher.permute(ranks, F.lit(list(_DAY_RADICES)), F.lit("date")),
        lambda permuted: F.date_add(
            start_date, (permuted[0] * low_radix + permuted[1]).cast("int")
        ).cast("string"),
    )
    output_format = (
        F.when(value.contains("."), "$3.$2.$1")
        .when(value.contains("/"), "$2/$3/$1")
        .otherwise("$0")
    )
    formatted = F.regexp_replace(new_date, r"(\d+)-(\d+)-(\d+)", output_format)
    return F.when(day_offset.between(0, high_radix * low_radix - 1), formatted)


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Permute the ASCII letters and digits of the local part, independently of letter case."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    chars = F.regexp_extract_all(local_part, F.lit("."), 0)

    def get_ascii_base(char: Column) -> Column:
        bases = [
            F.when(char.between(low, high), ord(low))
            for low, high in ("az", "AZ", "09")
        ]
        return F.coalesce(*bases)

    ranks = F.transform(
        chars, lambda char: F.coalesce(F.ascii(char) - get_ascii_base(char), F.lit(0))
    )
    radices = F.transform(
        chars,
        lambda char: F.when(char.between("0", "9"), 10)
        .when(get_ascii_base(char) > 0, 26)
        .otherwise(1),
    )
    permuted = cipher.permute(ranks, radices, F.concat(F.lit("@"), F.lower(domain)))
    new_chars = F.zip_with(
        chars,
        permuted,
        lambda char, rank: F.coalesce(F.char(get_ascii_base(char) + rank), char),
    )
    return F.concat_ws("@", F.array_join(new_chars, ""), domain)


_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
# Do not match a number that is part of a longer word or dotted number.
_START = r"(?<![0-9A-Za-z])(?<!\d\.)"
_END = r"(?![0-9A-Za-z]|\.\d)"

# The regex for each PII handler. If two match at the same position, the earlier takes precedence.
_PII_PATTERNS = {
    _pseudonymize_email: rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,63}}",
    _pseudonymize_iban: rf"{_START}[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_END}",
    _pseudonymize_card: rf"{_START}(?:\d{{13,19}}|\d{{4}}(?:(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}})){_END}",
    _pseudonymize_ssn: rf"{_START}\d{{3}}-\d\d-\d{{4}}{_END}",
    _pseudonymize_us_phone: (
        rf"{_START}(?:\+1\d{{10}}|(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})"
        + _END
    ),
    _pseudonymize_international_phone: rf"{_START}\+[2-9](?:[ .-]?\(?\d\)?){{6,13}}[ .-]?\d{_END}",
    _pseudonymize_ip_address: rf"{_START}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_END}",
    _pseudonymize_date: rf"{_START}(?:\d{{4}}-\d\d-\d\d|\d\d\.\d\d\.\d{{4}}|\d\d/\d\d/\d{{4}})(?!\d|\.\d)",
}
_ANY_PII_PATTERN = "|".join(_PII_PATTERNS.values())


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add the number of replacements as ``n_pseudonyms``.

    Supports Luhn-valid card numbers, IBANs with a valid checksum, SSNs, phone numbers, IPv4
    addresses, valid dates from 1900 to 2099 (2024-02-29, 29.02.2024, 02/29/2024) and the local
    part of email addresses. Matches that fail validation are left unchanged. Texts can be any
    length; their length and all other characters are preserved.

    Null text stays null with a count of 0. Rows are processed independently, including duplicates.
    Other columns pass through, but an existing ``n_pseudonyms`` is overwritten. Empty input returns
    an empty DataFrame.

    A key derived from ``secret`` appears in the query plan, so secure Spark's event logs as well.
    """
    replaced_df = docs.withColumn(
        "text", _replace_pii(F.col("text").cast("string"), Feistel(secret))
    )
    return replaced_df.withColumns(
        {"text": F.col("text.text"), "n_pseudonyms": F.col("text.count")}
    )


def pseudonymize_text(text: Column, secret: str) -> Column:
    """Return a column expression for the text that ``pseudonymize`` produces."""
    return _replace_pii(text, Feistel(secret))["text"]


def depseudonymize_text(text: Column, secret: str) -> Column:
    """Reverse ``pseudonymize_text``, given the same secret."""
    return _replace_pii(text, Feistel(secret, inverse=True))["text"]


def _replace_pii(text: Column, cipher: Feistel) -> Column:
    """Return a struct of the new ``text`` and the ``count`` of replaced values."""

    def replace_match(value: Column) -> Column:
        candidates = (
            F.when(value.rlike(f"^(?:{pattern})$"), handler(value, cipher))
            for handler, pattern in _PII_PATTERNS.items()
        )
        return F.struct(value.alias("old"), F.coalesce(*candidates).alias("new"))

    def apply_replacements(replacements: Column) -> Column:
        parts = F.zip_with(
            F.split(text, _ANY_PII_PATTERN),
            replacements,
            lambda prefix, value: F.concat_ws(
                "", prefix, F.coalesce(value["new"], value["old"])
            ),
        )
        return build_result(
            F.array_join(parts, ""), F.size(F.array_compact(replacements["new"]))
        )

    def build_result(new_text: Column, count: Column) -> Column:
        return F.struct(new_text.alias("text"), count.cast("bigint").alias("count"))

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(_ANY_PII_PATTERN), 0), replace_match
    )
    # Fast path: most texts have no digit or @, and this check is far cheaper than the full regex.
    return F.when(
        text.rlike("[0-9@]"), let(replacements, apply_replacements)
    ).otherwise(build_result(text, F.lit(0)))
