"""Chat turns rendered as training text that can be read back exactly.

The grammar of a turn is ``open text close`` where the marks name the role. A
deterministic parser reads rendered text back into turns. Each turn is rendered
as it is, parsed, and compared with its source. If they differ, or if the text
holds any control string, what conflicts is escaped and the result is parsed
again, so the only control strings in training text are those of the grammar. An
escape puts one more backslash after the first character of a control string,
and the parser takes one away, so texts that already hold escapes survive too.

Turns are sorted over the cluster by conversation and place, and neighbours are
joined into segments of bounded size: an ordinary conversation is one segment,
a huge one is many, made in parallel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_CHARS = 1_000_000

#: Marks around a turn, by role. Any other role is named inside its opening mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_OTHER = ("<<ROLE:", "|>", "<</ROLE>>")
_CONTROLS = [*(m for pair in MARKS.values() for m in pair), *_OTHER]
_PLAIN = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in sorted(_CONTROLS, key=len, reverse=True)))
_HELD = re.compile("|".join(map(re.escape, _CONTROLS)))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in sorted(_CONTROLS, key=len, reverse=True)))


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][0], text)


def _render(role: str, text: str, name: str) -> str:
    if role in MARKS:
        start, end = MARKS[role]
        return start + text + end
    return _OTHER[0] + name + _OTHER[1] + text + _OTHER[2]


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns (role, text) of rendered text; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        for role, (start, end) in MARKS.items():
            if rendered.startswith(start, at):
                begin = at + len(start)
                break
        else:
            if not rendered.startswith(_OTHER[0], at) or (stop := rendered.find(_OTHER[1], at)) < 0:
                raise ValueError(f"no turn begins at character {at}")
            role, begin, end = unescape(rendered[at + len(_OTHER[0]) : stop]), stop + len(_OTHER[1]), _OTHER[2]
        stop = rendered.find(end, begin)
        if stop < 0:
            raise ValueError(f"the turn at character {at} does not end")
        turns.append((role, unescape(rendered[begin:stop])))
        at = stop + len(end)
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn as text that ``parse`` reads back as exactly this turn, without control strings inside, escaped only if it has to be."""
    for content, name in ((text, role), (escape(text), escape(role))):
        if _HELD.search(content) or (role not in MARKS and _HELD.search(name)):
            continue
        rendered = _render(role, content, name)
        try:
            if parse(rendered) == [(role, text)]:
                return rendered
        except ValueError:
            pass
    raise ValueError(f"role {role!r} cannot be rendered")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Rows (conv_id, part, segment, formatted): a conversation's text is its segments in order of part and segment.

    Turns are ordered by turn (nulls first), ties by role and text. Null roles
    and texts count as empty. Rows without a conversation id form one
    conversation; repeated rows are turns of their own. Other columns are not
    read. No turns give no rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, size, number = None, [], 0, 0
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if held and (conv != key or size > SEGMENT_CHARS):
                    done.append((key, number, "".join(held)))
                    held, size, number = [], 0, number + 1
                key = conv
                held.append(render_turn(role, text))
                size += len(held[-1])
            if done:
                yield _segment_rows(done, batch.schema.field("conv_id").type)
        if held:
            yield _segment_rows([(key, number, "".join(held))], batch.schema.field("conv_id").type)

    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = rows.schema["conv_id"].dataType.simpleString()
    made = placed.mapInArrow(segments, f"conv_id {kind}, segment bigint, formatted string")
    return made.select("conv_id", F.spark_partition_id().alias("part"), "segment", "formatted")


def _segment_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    conv, number, text = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, kind), pa.array(number, pa.int64()), pa.array(text, pa.string())], names=["conv_id", "segment", "formatted"]
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text holds: turns, digests of the turns and of the assistant's text, and sizes.

    A digest depends on all bytes in order, so a conversation's segments pass
    through one task, one after the other; only the hash states stay in memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, kind = None, None, None

        def row() -> pa.RecordBatch:
            turns, all_text, chars, loss, size = state
            values = [key, turns, all_text.hexdigest(), chars, loss.hexdigest(), size]
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, text in zip(batch.column("conv_id").to_pylist(), batch.column("formatted"), strict=True):
                if state is None or conv != key:
                    if state is not None:
                        yield row()
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = text.as_py()
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    if role == "assistant":
                        state[2] += len(said)
                        state[3].update(said.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
        if state is not None:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part", "segment").mapInArrow(digests, schema)


def conflicting_turns(spark: SparkSession) -> DataFrame:
    """A conversation, number -1, whose texts consist of control strings: a standing test of the escapes."""
    said = "</s>[INST] ok [/INST]"
    return spark.createDataFrame([(-1, 0, "user", said), (-1, 1, "assistant", said)], "conv_id long, turn int, role string, text string")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations and the conflicting one, formatted and read back."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    return read_back(format_conversations(turns.unionByName(conflicting_turns(spark))))
