"""Conversations as training texts with turn marks and a loss mask, and back.

The template writes control strings such as ``<|im_end|>`` around each turn.
The same strings inside a turn are escaped: each ``<`` followed by bars gets one
bar more, so ``<|`` and another character can only come from the template.
Reading back takes that bar away.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.chat_template import compile_template
from rookery.llm.turns import map_conversations

CHAT = """{% for message in messages -%}
<|im_start|>{{ message.role | one_line }}
{% if message.role == "assistant" -%}
{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else -%}
{{ message.text | escape }}
{%- endif %}<|im_end|>
{% endfor %}"""
LINE_END = "<|line|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(?=\|)", "<|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(?=\|)", "<", text)


def one_line(text: str) -> str:
    """An escaped text whose line ends are control strings."""
    return escape(text).replace("\n", LINE_END)


FILTERS = {"escape": escape, "one_line": one_line}


@lru_cache(16)
def _template(source: str):
    """The compiled template, kept from task to task."""
    return compile_template(source, FILTERS)


def format_conversations(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """``conv_id, formatted, learned`` for each conversation of ``turns (conv_id,
    turn, role, text)``.

    ``template`` sees the turns as ``messages`` with ``role`` and ``text``, and
    has the filters ``escape`` and ``one_line``.  ``learned`` lists the character
    spans that a model learns to write.

    Null roles and texts are empty ones, turns without a number come first, and
    rows without ``conv_id`` form one conversation.  An empty table gives an
    empty result.
    """
    _template(template)  # a faulty template fails here, before any task starts

    def describe(rows):
        text, spans = _template(template)(messages=[{"role": role or "", "text": said or ""} for _, role, said in rows])
        return text, [{"start": a, "end": b} for a, b in spans]

    return map_conversations(turns.select("conv_id", "turn", "role", "text"), describe,
                             "formatted string, learned array<struct<start:long,end:long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, answers, n_chars`` from texts that the chat template
    wrote: the turns as they were, and what lies under the loss mask."""
    def work(batches):
        import pyarrow as pa
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                ids, texts, spans = batch.slice(at, 200).columns
                texts = texts.to_pylist()
                turns = [[{"role": unescape(role.replace(LINE_END, "\n")), "text": unescape(said)}
                          for role, said in TURN.findall(text)] for text in texts]
                answers = [[unescape(text[s["start"]:s["end"]]) for s in own] for text, own in zip(texts, spans.to_pylist())]
                said = pa.struct([("role", pa.string()), ("text", pa.string())])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(turns, pa.list_(said)), pa.array(answers, pa.list_(pa.string())),
                     pa.array(map(len, texts), pa.int64())], ["conv_id", "turns", "answers", "n_chars"])

    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        work, f"conv_id {key}, turns array<struct<role:string,text:string>>, answers array<string>, n_chars long")


def format_report(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and list digests of what was read:
    of all turns and of the texts a model learns from."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    answers = F.concat_ws("", "answers")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.concat_ws("", said), 256).alias("turns_sha256"),
        F.length(answers).cast("long").alias("loss_chars"), F.sha2(answers, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))
