"""PII detection and masking using only native Spark expressions, without a shuffle.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms
them, and context words on either side raise or lower the score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    call_function,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5
# Minimum entropy, in bits per character, for a string of mixed character classes to look random.
MIN_SECRET_ENTROPY = 3.0
_MIXED_CHARACTERS = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]{2}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running totals or maxima by stride doubling; repeated appends would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, scan_step)

    return _let(values, scan)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn check digit of a payment card number."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(_split_characters(reverse(digits)), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the mod-97 check digits of an IBAN, given without spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(_split_characters(rotated), lit(0), update_remainder) == 1


def _make_card_validator(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda match: _let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_len, max_len) & passes_luhn(digits),
    )


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_likely_secret(match: Column) -> Column:
    def add_entropy_term(total: Column, character: Column) -> Column:
        probability = 1 - F.length(replace(match, character)) / F.length(match)
        return total - probability * log2(probability)

    entropy = aggregate(
        array_distinct(_split_characters(match)), lit(0.0), add_entropy_term
    )
    return match.rlike(_MIXED_CHARACTERS) & (entropy >= MIN_SECRET_ENTROPY)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``cue`` is a cheap prefilter pattern that every text with a match must contain. ``score`` is the
    base score of a valid match, before adjusting for ``supporting`` or ``opposing`` context words.
    """

    kind: str
    pattern: str
    cue: str
    score: float
    supporting: str
    opposing: str = "invoice isbn order serial sku tracking version"
    validator: Callable[[Column], Column] | None = None


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
# Possessive quantifiers and lookbehinds ensure linear time and constant stack on very long runs.
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"

# IBAN length mapped to the European countries that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL BY CY HU PL",
    29: "UA",
    31: "MT",
}
# A known length stops the match before a trailing "BIC" or "EUR". Other countries fall back to
# matching four-character groups.
_IBAN_PATTERNS = [
    *(
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]

# These score above MIN_SCORE regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        score=0.9,
        supporting="contact correo courriel email mail mailto write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cue=r"\.[0-9]",
        score=0.75,
        supporting="address client host ip login server",
        validator=_is_ip,
    ),
    Recognizer(
        "card",
        _DIGIT_RUN,
        "[0-9]",
        0.8,
        _CARD_CONTEXT_WORDS,
        validator=_make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        0.75,
        _PHONE_CONTEXT_WORDS,
        validator=_is_phone,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_PATTERNS)})\b",
        cue="[A-Z]{2}[0-9]{2}",
        score=0.65,
        supporting="account bank compte cuenta iban konto transfer",
        validator=_is_iban,
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        "[0-9]",
        0.3,
        _CARD_CONTEXT_WORDS,
        validator=_make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cue="-[0-9]{2}-",
        score=0.3,
        supporting="security social ssn taxpayer",
        validator=_is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cue="[0-9][ .-][0-9]{4}",
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        cue="[0-9]|[A-Z]{2}",
        score=0.3,
        supporting="apikey auth authorization bearer credentials key passwd password secret token",
        opposing="checksum commit digest fingerprint public",
        validator=_is_likely_secret,
    ),
)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context_size = lit(CONTEXT_CHARS)
    context = lower(
        concat_ws(" ", right(before, context_size), left(after, context_size))
    )

    def contains_any(words: str) -> Column:
        return context.rlike(
            rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
        ).cast("int")

    bonus = CONTEXT_BONUS * contains_any(recognizer.supporting)
    penalty = CONTEXT_PENALTY * contains_any(recognizer.opposing)
    return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 4)


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's valid spans. Offsets are prefix sums of match and gap lengths."""

    def build_spans(parts: Column) -> Column:
        def end_offsets(len_fn: Callable[[Column], Column]) -> Column:
            steps = transform(
                parts.matches, lambda match, i: len_fn(parts.gaps[i]) + len_fn(match)
            )
            return _prefix_scan(steps, add)

        def build_span(match: Column, i: Column, ends: Column) -> Column:
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (ends.chars[i] - F.length(match)).alias("start"),
                ends.chars[i].alias("end"),
                _score_with_context(recognizer, parts.gaps[i], parts.gaps[i + 1]).alias(
                    "score"
                ),
                (ends.bytes[i] - octet_length(match)).alias("byte_start"),
                ends.bytes[i].alias("byte_end"),
            )
            return (
                when(recognizer.validator(match), span)
                if recognizer.validator
                else span
            )

        return _let(
            struct(
                end_offsets(F.length).alias("chars"),
                end_offsets(octet_length).alias("bytes"),
            ),
            lambda ends: transform(
                parts.matches, lambda match, i: build_span(match, i, ends)
            ),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    parts = struct(
        matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
    )
    spans = array_compact(_let(parts, build_spans))
    return when(text.rlike(recognizer.cue), spans).otherwise(F.array())


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the spans scoring at least ``min_score``, ordered by recognizer and then by start.

    Each has a ``kind``, a ``score``, zero-based ``start`` and exclusive ``end`` offsets in code
    points, and the same offsets in bytes. Matches of one kind are leftmost and never overlap, and
    substrings of a match that fails validation are not retried. Different kinds may overlap.
    """
    spans = concat(
        *(_find_scored_spans(text, recognizer) for recognizer in recognizers)
    )
    return F.filter(spans, lambda span: span.score >= min_score)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``<EMAIL>``. Overlaps share one tag."""

    def rebuild_text(data: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = substr(data, max_ends[i] + 1, span.start - max_ends[i]).cast("string")
            tag = format_string("<%s>", upper(span.kind))
            return when(span.start >= max_ends[i], concat(gap, tag))

        suffix = substr(data, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        ends = array_prepend(transform(sorted_spans, lambda span: -span.minus_end), 0)
        return _let(
            struct(
                text.cast("binary").alias("data"),
                _prefix_scan(ends, greatest).alias("covered"),
            ),
            lambda bound: rebuild_text(bound.data, sorted_spans, bound.covered),
        )

    def sort_key(span: Column) -> Column:
        start = span.byte_start.alias("start")
        minus_end = (-span.byte_end).alias("minus_end")
        return struct(start, minus_end, span.kind.alias("kind"))

    return _let(sort_array(transform(spans, sort_key)), mask_sorted_spans)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the result of ``find_pii_spans`` on the full ``text``.

    Returns one row per input row, including duplicates. Null or empty text has no spans. Other
    columns are preserved, but an existing ``spans`` column is overwritten.
    """
    return docs.withColumn("spans", find_pii_spans(col("text"), recognizers, min_score))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the PII in ``text`` with tags, leaving everything else unchanged.

    Null text stays null. Overlapping spans take the tag of the earliest, then the longest.
    """
    text = col("text")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
