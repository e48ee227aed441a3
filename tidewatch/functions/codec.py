"""Wire formats of the benchmark's topics.

Input topic values are ASCII ``"<input_ts> <data>"``; output topic values are
JSON ``{"inputTS":..,"data":..,"key":..}``. Decoding itself never raises: a
malformed value yields a reason (input) or a null record (output) so callers
can set it aside; :func:`strict_records` fails the job instead when wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGNED_INT = r"^-?[0-9]+\z"
_UNSIGNED_INT = r"^[0-9]+\z"
# Hex of a byte string whose every byte is 0..127.
_ASCII_HEX = r"^([0-7][0-9A-F])*\z"

OUTPUT_JSON_FIELDS = "inputTS: string, data: bigint, key: bigint"

# Reasons a value of the input topic is malformed, in the order they are tested.
MALFORMED_REASONS = ("empty", "not_ascii", "too_few_tokens", "bad_input_ts", "bad_data")


def _int_token(tok: Column, pattern: str) -> Column:
    """The token as a 64-bit integer, or null unless it matches ``pattern`` and fits."""
    return F.when(tok.rlike(pattern), tok.try_cast("long"))


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Field accesses on a parsed struct would otherwise be inlined by the
    optimizer, re-running the parse for every reference. A one-element
    ``explode`` is a generator the optimizer does not inline through.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def input_tokens(value: Column) -> Column:
    """Tokens of an input-topic value, split on single spaces."""
    return F.split(value.cast("string"), " ", -1)


def decode_tokens(value: Column, tokens: Column) -> Column:
    """``struct(input_ts, data, reason)`` from a value and its :func:`input_tokens`.

    Token 1 is the creation time, token 2 the non-negative sequence id and
    further tokens are ignored. ``reason`` is null for a well-formed value,
    otherwise the first failing check of :data:`MALFORMED_REASONS`.
    """
    tok1, tok2 = F.get(tokens, 0), F.get(tokens, 1)
    input_ts = _int_token(tok1, _SIGNED_INT)
    data = _int_token(tok2, _UNSIGNED_INT)
    reason = (F.when(F.octet_length(value) == 0, F.lit("empty"))
              .when(~F.hex(value).rlike(_ASCII_HEX), F.lit("not_ascii"))
              .when(F.size(tokens) < 2, F.lit("too_few_tokens"))
              .when(input_ts.isNull(), F.lit("bad_input_ts"))
              .when(data.isNull(), F.lit("bad_data")))
    return F.struct(
        F.when(reason.isNull(), input_ts).alias("input_ts"),
        F.when(reason.isNull(), data).alias("data"),
        reason.alias("reason"))


def decode_input(value: Column) -> Column:
    """Decode an input-topic value into ``struct(input_ts, data, reason)``
    (see :func:`decode_tokens`). For large inputs prefer
    :func:`decode_input_rows`, which splits each value once."""
    return decode_tokens(value, input_tokens(value))


def decode_input_rows(df: DataFrame, value: str = "value", out: str = "rec") -> DataFrame:
    """Add ``out`` = decoded record of column ``value``, splitting each value once."""
    d = with_evaluated(df, "_tokens", input_tokens(F.col(value)))
    return d.withColumn(out, decode_tokens(F.col(value), F.col("_tokens"))).drop("_tokens")


def strict_records(decoded: DataFrame, rec: str = "rec") -> DataFrame:
    """Fail the job on the first malformed value (the job's default), instead
    of setting malformed values aside."""
    reason = F.col(f"{rec}.reason")
    check = F.when(reason.isNotNull(),
                   F.raise_error(F.concat(F.lit("malformed input value: "), reason))).otherwise(True)
    return decoded.where(check)


#: Follows the value when it is parsed, and is found again only if the value ended where it should.
_END = 7_000_000_019


def output_json(value: Column) -> Column:
    """The output-topic value parsed as JSON: an array of it and an end mark.

    A parser stops at the end of a lone value and would overlook text after it. With
    such text, the array has another length or the mark isn't its second element.
    """
    text = F.concat(F.lit("["), value.cast("string"), F.lit(f', {{"data": {_END}}}]'))
    return F.from_json(text, f"array<struct<{OUTPUT_JSON_FIELDS}>>", {"allowSingleQuotes": "false"})


def output_record(parsed: Column) -> Column:
    """``struct(input_ts, data, key)`` from :func:`output_json`, or null.

    ``inputTS``, ``data`` and ``key`` must be JSON integers fitting 64 bits;
    ``inputTS`` may also be a string of decimal digits with an optional minus,
    as some writers quote it. White space between tokens is accepted.
    """
    j = F.get(parsed, 0)
    input_ts = _int_token(j["inputTS"], _SIGNED_INT)
    ok = ((F.size(parsed) == 2) & (F.get(parsed, 1)["data"] == _END)
          & input_ts.isNotNull() & j["data"].isNotNull() & j["key"].isNotNull())
    return F.when(ok, F.struct(input_ts.alias("input_ts"), j["data"].alias("data"),
                               j["key"].alias("key")))


def parse_output(value: Column) -> Column:
    """Parse an output-topic value into ``struct(input_ts, data, key)`` or null
    (see :func:`output_record`). For large inputs prefer :func:`parse_output_rows`."""
    return output_record(output_json(value))


def parse_output_rows(df: DataFrame, value: str = "value", out: str = "rec") -> DataFrame:
    """Add ``out`` = parsed record of column ``value``, parsing each value once."""
    d = with_evaluated(df, "_json", output_json(F.col(value)))
    return d.withColumn(out, output_record(F.col("_json"))).drop("_json")


def encode_input(input_ts: Column, data: Column) -> Column:
    """Input-topic value bytes ``"<input_ts> <data>"``."""
    return F.concat_ws(" ", input_ts.cast("string"), data.cast("string")).cast("binary")


def encode_output(input_ts: Column, data: Column, key: Column) -> Column:
    """Output-topic value bytes: JSON with numeric inputTS, data and key."""
    return F.to_json(F.struct(input_ts.alias("inputTS"), data.alias("data"),
                              key.alias("key"))).cast("binary")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond part dropped."""
    return F.unix_millis(ts)


def floor_div(x: Column, d) -> Column:
    """Integer division rounding toward negative infinity.

    The numerator is first made an exact multiple of ``d``, so the quotient is
    exact for any |x| below 2^53 * d (epoch milliseconds are far below).
    """
    d = d if isinstance(d, Column) else F.lit(d)
    return ((x - F.pmod(x, d)) / d).cast("long")


def align_down(x: Column, step) -> Column:
    """Greatest multiple of ``step`` not above ``x`` (works for negative x)."""
    step = step if isinstance(step, Column) else F.lit(step)
    return x - F.pmod(x, step)


def align_up(x: Column, step) -> Column:
    """Smallest multiple of ``step`` not below ``x``."""
    step = step if isinstance(step, Column) else F.lit(step)
    return x + F.pmod(-x, step)


def integer_part(text: Column) -> Column:
    """Integer part of decimal text (digits before the first '.', with sign).

    Null, empty, ``NaN`` and anything that is not decimal text give null.
    """
    ok = text.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?\z")
    return F.when(ok, F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("long"))
