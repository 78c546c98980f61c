"""Message-bus records: decoding and encoding payloads, all JVM-side.

Inbound message payloads are either JSON objects or Python dict literals
(single- or double-quoted strings, ``True``/``False``/``None``, Python
escapes). Rather than a Python UDF per record, a payload is tokenised with
Java regular expressions into ``key: value`` pairs, each string token is
rewritten into a JSON string literal and decoded by the JSON reader, so the
whole decode stays on the JVM. Payloads with lists or objects inside are
rewritten to JSON as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.time import parse_iso_instant, utc_format

MESSAGE_TOPIC = "inbound-messages"
REPORT_TOPIC = "parsed-reports"

# A quoted string token (either quote kind, backslash escapes), written as an
# unrolled loop so long texts match without deep regex recursion.
_SQ = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_DQ = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STR = f"(?:{_SQ}|{_DQ})"
_NUM = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_WORD = r"(?:True|False|None|true|false|null)"
_VALUE = f"(?:{_STR}|{_NUM}|{_WORD})"
_PAIR = rf"\s*{_STR}\s*:\s*{_VALUE}\s*"
# The whole payload: one flat object of key: value pairs.
WHOLE_OBJECT = rf"(?s)^\s*\{{(?:{_PAIR}(?:,{_PAIR})*)?\}}\s*$"
# One pair, anchored at the end of the previous one (\G), capturing key and value.
NEXT_PAIR = rf"(?s)\G\s*[{{,]\s*({_STR})\s*:\s*({_VALUE})"

# Escapes preceded by an even number of backslashes (so not themselves escaped).
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"

MESSAGE_COLUMNS = ["group_name", "sent_time", "text", "is_admin", "is_reply", "message_id"]


def _string_value(token: Column) -> Column:
    """Decode a quoted string token (Python or JSON escapes) to its text."""
    inner = token.substr(F.lit(2), F.length(token) - F.lit(2))
    single = token.startswith("'")
    # an unescaped double quote inside a single-quoted string must be escaped for JSON
    fixed = F.when(single, F.regexp_replace(inner, _UNESCAPED + '"', r'$1\\"')).otherwise(inner)
    # \' is a Python escape with no JSON form: it is just an apostrophe
    fixed = F.regexp_replace(fixed, _UNESCAPED + r"\\'", "$1'")
    # \xNN -> \u00NN
    fixed = F.regexp_replace(fixed, _UNESCAPED + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    decoded = F.from_json(F.concat(F.lit('["'), fixed, F.lit('"]')), "array<string>",
                          {"allowUnquotedControlChars": "true", "mode": "PERMISSIVE"})
    return F.when(token.rlike(f"(?s)^{_STR}$"), decoded.getItem(0))


def _pairs(payload: Column) -> Column:
    keys = F.regexp_extract_all(payload, F.lit(NEXT_PAIR), 1)
    values = F.regexp_extract_all(payload, F.lit(NEXT_PAIR), 2)
    return F.arrays_zip(keys.alias("k"), values.alias("v"))


def _field_token(pairs: Column, name: str) -> Column:
    """Value token of the last pair whose key decodes to ``name`` (null when absent)."""
    matching = F.filter(pairs, lambda p: p.getField("k").isin(f"'{name}'", f'"{name}"'))
    return F.when(F.size(matching) > 0, F.element_at(matching, -1).getField("v"))


def _bool_value(token: Column) -> Column:
    return (F.when(token.isin("True", "true"), F.lit(True))
            .when(token.isin("False", "false"), F.lit(False)))


def _long_value(token: Column) -> Column:
    return F.when(token.rlike(r"^-?\d+$"), token.try_cast("bigint"))


FIELD_TOKENS = ("group", "sentTime", "text", "isAdmin", "isReply", "messageId")
_MESSAGE_TYPES = ("string", "string", "string", "boolean", "boolean", "bigint")


def variant_fields(items: Column, types: dict[str, str]) -> list[Column]:
    """Fields of the only item of a parsed list; null for another JSON type, and all null beside a second item."""
    alone, columns = F.try_variant_get(items, "$[1]", "variant").isNull(), []
    for field, kind in types.items():
        item = F.try_variant_get(items, f"$[0].{field}", "variant")
        json_type = "BIGINT" if kind == "int" else kind.upper()
        columns.append(F.when(alone & (F.schema_of_variant(item) == json_type), F.try_variant_get(item, "$", kind)))
    return columns


def decode_message_frame(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add the six typed message columns decoded from ``value_col``.

    Three projections: the payload is tokenised once, the field tokens are
    picked once, and only then decoded. (Folding them into one expression
    would re-run the tokeniser for every field.)
    """
    keep = list(keep or [])
    text = F.when(F.col(value_col).isNotNull(), F.col(value_col).cast("string"))
    flat = text.rlike(WHOLE_OBJECT)
    tokenised = df.select(*keep, flat.alias("_ok"), _pairs(text).alias("_pairs"), F.when(~flat, _nested_object(text)).alias("_nested"))
    tokens = tokenised.select(*keep, "_ok", "_nested", *[_field_token(F.col("_pairs"), name).alias(f"_t_{name}")
                                                         for name in FIELD_TOKENS])
    ok = F.col("_ok")
    nested = dict(zip(FIELD_TOKENS, variant_fields(F.col("_nested"), dict(zip(FIELD_TOKENS, _MESSAGE_TYPES)))))
    # emitted by a generator, which keeps later filters from decoding each field again
    return tokens.select(*keep, F.inline(F.array(F.struct(
        F.when(ok, _string_value(F.col("_t_group"))).otherwise(nested["group"]).alias("group_name"),
        F.when(ok, parse_iso_instant(_string_value(F.col("_t_sentTime")))).otherwise(parse_iso_instant(nested["sentTime"])).alias("sent_time"),
        F.when(ok, _string_value(F.col("_t_text"))).otherwise(nested["text"]).alias("text"),
        F.when(ok, _bool_value(F.col("_t_isAdmin"))).otherwise(nested["isAdmin"]).alias("is_admin"),
        F.when(ok, _bool_value(F.col("_t_isReply"))).otherwise(nested["isReply"]).alias("is_reply"),
        F.when(ok, _long_value(F.col("_t_messageId"))).otherwise(nested["messageId"]).alias("message_id"),
    ))))


#: One token of a payload of any depth; any other character is a token of its own.
_TOKEN = rf"(?s){_STR}|{_NUM}|{_WORD}|."


def _nested_object(payload: Column) -> Column:
    """A payload with lists or objects inside as a variant: the only item of a list, null if it does not parse.

    Every token is rewritten to its JSON form, and the JSON parser judges the whole.
    """
    def to_json_token(token: Column) -> Column:
        quoted = F.to_json(F.array(_string_value(token)))
        return (F.when(token.rlike(f"(?s)^{_STR}$"), F.coalesce(quoted.substr(F.lit(2), F.length(quoted) - 2), F.lit("!")))
                .when(token.isin("True", "False"), F.lower(token)).when(token == "None", F.lit("null")).otherwise(token))
    tokens = F.transform(F.regexp_extract_all(payload, F.lit(_TOKEN), 0), to_json_token)
    return F.try_parse_json(F.concat(F.lit("["), F.array_join(tokens, ""), F.lit("]")))


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def decode_messages(records: DataFrame) -> DataFrame:
    """One typed row per record of the inbound message topic."""
    return decode_message_frame(topic_records(records, MESSAGE_TOPIC),
                                keep=["topic_partition", "record_offset"])


def drop_incomplete(decoded: DataFrame) -> DataFrame:
    """Keep decoded messages with all six fields present (empty text is kept)."""
    cond = None
    for c in MESSAGE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return decoded.where(cond)


#: Fields of a report's JSON payload, with their column and its type.
_REPORT_FIELDS = {
    "group": ("group_name", "string"), "sentTime": ("sent_time", "string"), "isAdmin": ("is_admin", "boolean"),
    "checkpoint": ("checkpoint", "string"), "city": ("city", "string"), "status": ("status", "string"),
    "direction": ("direction", "string"), "messageId": ("message_id", "bigint"), "pos": ("pos", "int"),
}


def decode_report_payload(value: Column) -> list[Column]:
    """Typed report columns from a JSON payload; unknown fields ignored, nulls kept.

    A value of another JSON type gives null, and so does every field of a
    payload that is not one JSON object. The payload is read as the only item
    of a list, as text after the object would otherwise go unnoticed.
    """
    items = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")))
    typed = variant_fields(items, {field: kind for field, (_, kind) in _REPORT_FIELDS.items()})
    return [(parse_iso_instant(c) if name == "sent_time" else c).alias(name)
            for c, (name, _) in zip(typed, _REPORT_FIELDS.values())]


def decode_reports(records: DataFrame) -> DataFrame:
    """One typed row per record of the structured report topic."""
    return topic_records(records, REPORT_TOPIC).select(
        "topic_partition", "record_offset", *decode_report_payload(F.col("value")))


def iso_offset_text(ts: Column) -> Column:
    """An instant as ISO-8601 with microseconds and an explicit +00:00 offset."""
    return utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def encode_messages(messages: DataFrame) -> DataFrame:
    """Messages as JSON records keyed by their group."""
    payload = F.to_json(F.struct(
        F.col("group_name").alias("group"), iso_offset_text(F.col("sent_time")).alias("sentTime"),
        F.col("text").alias("text"), F.col("is_admin").alias("isAdmin"),
        F.col("is_reply").alias("isReply"), F.col("message_id").alias("messageId")))
    return messages.select("group_name", "message_id", F.col("group_name").alias("record_key"),
                           payload.alias("value"))


def encode_reports(reports: DataFrame) -> DataFrame:
    """Reports as unkeyed JSON records (a null city is left out)."""
    payload = F.to_json(F.struct(
        F.col("group_name").alias("group"), iso_offset_text(F.col("sent_time")).alias("sentTime"),
        F.col("is_admin").alias("isAdmin"), "checkpoint", "city", "status", "direction",
        F.col("message_id").alias("messageId"), "pos", "report_id"))
    return reports.select("report_id", F.lit(None).cast("string").alias("record_key"),
                          payload.alias("value"))
