"""Chat records of any known layout as canonical turns, and turns as training text with a loss mask.

A record's layout is recognised by the hash of its nested field paths, not by its values. Each hash selects
a declarative mapping that says where role and text of the turns are. Everything is a built-in expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"

# JSON readers otherwise give up on texts of more than 20 million characters.
ANY_LENGTH = "map('maxStringLen', '2147483647')"

# Layout: nested fields in alphabetical order ([] marks a list), then the record's turns as SQL over the JSON text `r`.
LAYOUTS = {
    "{messages:[{content,role}]}":
        "transform(from_json(r, 'messages array<struct<role:string,content:string>>').messages, m -> struct(m.role, m.content as text))",
    "{messages:[{role,text}]}":
        "from_json(r, 'messages array<struct<role:string,text:string>>').messages",
    "{conversations:[{from,value}]}":
        "transform(from_json(r, 'conversations array<struct<from:string,value:string>>').conversations, "
        "m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    "{completion,prompt}":
        "array(struct('user' as role, from_json(r, 'prompt string').prompt as text), struct('assistant' as role, from_json(r, 'completion string').completion as text))",
    "{prompt,response}":
        "array(struct('user' as role, from_json(r, 'prompt string').prompt as text), struct('assistant' as role, from_json(r, 'response string').response as text))",
    "{instruction,output}":
        "array(struct('user' as role, from_json(r, 'instruction string').instruction as text), struct('assistant' as role, from_json(r, 'output string').output as text))",
    "{input,instruction,output}":
        "array(struct('user' as role, concat_ws('\n\n', from_json(r, 'instruction string').instruction, nullif(from_json(r, 'input string').input, '')) as text), "
        "struct('assistant' as role, from_json(r, 'output string').output as text))",
}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Openings of control strings in common chat templates; the backslashes after the bracket count how often a text was escaped.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
LEARNED_ROLE = "assistant"


NESTING = 16  # levels that a field without meaning for any layout may have


def without_other_fields(shape: Column, fields: Iterable[str]) -> Column:
    """A record's schema without the fields, at any depth, whose names are not in ``fields``."""
    inside = "[^<>]*+"
    for _ in range(NESTING):
        inside = f"(?:[^<>]++|<{inside}>)*+"
    plain = F.regexp_replace(shape, "`(?:[^`]|``)*+`", "other")  # only names with special characters are quoted
    kept = F.regexp_replace(plain, rf"(?<=[<, ])(?!(?:{'|'.join(fields)}):)\w++: [A-Z_]++(?:\([0-9, ]*+\)|<{inside}>)?+(?:, )?+", "")
    return F.regexp_replace(kept, ", >", ">")


def layout_paths(record: Column, fields: Iterable[str]) -> Column:
    """The nested field paths of a JSON record, as far as they have names in ``fields``; NULL if it is not valid JSON.

    Text values are emptied first, as a variant holds neither very long strings nor very long records.
    """
    inside = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
    emptied = F.regexp_replace(record, rf'(?s)"(?:({inside})(?="\s*+:)|{inside})"', '"$1"')
    shape = without_other_fields(F.schema_of_variant(F.try_parse_json(emptied)), fields)
    no_types = F.regexp_replace(shape, r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?", "")
    nested = F.regexp_replace(F.regexp_replace(no_types, "OBJECT<", "{"), "ARRAY<", "[")
    # Brackets close in the order they opened, and every list of a known layout holds records.
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(nested, ">>>", "}]}"), ">", "}"), " ", "")


def canonical_turns(records: DataFrame, record: str = "record", layouts: Mapping[str, str] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` (hash of the field paths) and ``turns``, which replace columns of these names.

    ``layouts`` maps field paths to turns, as ``LAYOUTS`` does; pass ``LAYOUTS | {...}`` to add some. Fields that no
    layout names, such as ids, don't matter. ``turns`` is NULL for text that is not JSON and for a layout without a
    mapping. NULL role or text of a turn becomes empty. The layout's hash is returned either way, so that unknown
    ones can be counted.
    """
    paths = layout_paths(F.col(record), sorted(set(re.findall(r"\w+", " ".join(layouts)))))
    keyed = records.withColumn("layout", F.when(paths.isNotNull(), F.xxhash64(paths)))
    mapped = F.lit(None).cast(TURNS)
    name = "`" + record.replace("`", "``") + "`"
    for paths, turns in layouts.items():
        mapped = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), F.expr(re.sub(r"from_json\(r, ('[^']*')\)", lambda m: f"from_json({name}, {m[1]}, {ANY_LENGTH})", turns))).otherwise(mapped)
    filled = F.transform(mapped, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return keyed.withColumn("turns", filled)


def records_from_turns(rows: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """One JSON record per conversation from a table with a row per turn (``role``, ``text``), in turn order.

    Turns that share a number are ordered by role and text. A conversation is one training example, so its
    turns meet in one row. NULL text is kept as an empty one.
    """
    turn = F.struct(F.col(order).alias("n"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(conversation).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    messages = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return grouped.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def escape(text: Column) -> Column:
    """The text with a backslash inside each control string, so that none can act as one."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2")


def format_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted`` (the training text) and ``loss_spans`` (first and next code point, from 0).

    The spans cover the text of each assistant turn and nothing else.
    """
    heads = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
    marked = F.transform("turns", lambda t: F.struct(heads(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == LEARNED_ROLE).alias("learned")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def span(done: Column, t: Column) -> Column:
        first = done["at"] + F.length(t["head"])
        stop = first + F.length(t["body"])
        more = F.when(t["learned"], F.array(F.struct(first.alias("start"), stop.alias("stop")))).otherwise(F.array().cast("array<struct<start:int,stop:int>>"))
        return F.struct((stop + len(END)).alias("at"), F.concat(done["spans"], more).alias("spans"))

    return (records.withColumn("_marked", marked)
            .withColumn("formatted", F.array_join(F.transform("_marked", lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("_marked", start, span)["spans"]).drop("_marked"))


def read_formatted(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` and ``learned_text`` (the unescaped text under the loss mask) read back from it."""
    parts = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["stop"] - s["start"])))
    return formatted.withColumn("turns", turns).withColumn("learned_text", F.array_join(learned, ""))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and describe each conversation as read back from the training text."""
    records = canonical_turns(records_from_turns(rows)).select("conv_id", "turns")
    back = read_formatted(format_turns(records).select("conv_id", "formatted", "loss_spans"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
