"""Chat formatting: turns to marked text with loss flags, and back.

A declarative template names the marks around a turn, the roles whose words
count towards the training loss, and which role may follow which.  A
finite-state machine walks each conversation turn by turn, notes turns out of
order and emits text segments, each with its loss flag.  Mark-like strings
inside a text are escaped reversibly, so no text can open or close a turn.

A conversation streams through one task in turn order with constant memory,
however long it is: its checksums run over all its turns in sequence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss roles and turn order of a chat format.

    Both marks begin with ``<|``; escaping puts a backslash between those two
    characters wherever a text has them.
    """

    open_turn: str = "<|im_start|>"
    close_turn: str = "<|im_end|>"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """(text, loss) pieces of one turn."""
        return [(f"{self.open_turn}{escape_role(role)}\n", False), (escape(text), role in self.loss_roles),
                (f"{self.close_turn}\n", False)]

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """(role, text) of every turn in a formatted text; the inverse of :meth:`segments`."""
        turn = re.compile(f"{re.escape(self.open_turn)}(.*?)\n(.*?){re.escape(self.close_turn)}\n", re.DOTALL)
        found, at = [], 0
        while at < len(formatted):
            if not (m := turn.match(formatted, at)):
                raise ValueError(f"no turn at character {at}")
            found.append((unescape_role(m[1]), unescape(m[2])))
            at = m.end()
        return found


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role also may not hold a line break."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def _by_conversation(df: DataFrame, *order: str) -> DataFrame:
    """Rows of a conversation together and in order; ids as text, which keeps nulls exact."""
    return (df.withColumn("conv_id", F.col("conv_id").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", *order))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn: conv_id, position, segments, in_order.

    ``turns`` has conv_id, turn, role, text.  Null roles and texts count as
    empty; rows without conv_id form one conversation; repeated turn numbers
    stay, ordered by role and text.  ``in_order`` is false where the role may
    not follow the one before it; such a turn is still formatted.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, position = "", None, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if state is None or conv_id != conv:
                    conv, state, position = conv_id, START, 0
                rows.append((conv_id, position, [{"text": t, "loss": flag}
                                                 for t, flag in template.segments(role, text)],
                             role in template.follows.get(state, ())))
                state, position = role, position + 1
            yield pd.DataFrame(rows, columns=["conv_id", "position", "segments", "in_order"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (_by_conversation(rows, "turn", "role", "text").select("conv_id", "role", "text")
            .mapInPandas(run, f"conv_id string, position long, segments {SEGMENTS}, in_order boolean")
            .withColumn("conv_id", F.col("conv_id").cast(kind)))


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digest of every conversation, recovered from its formatted text and loss flags.

    Gives conv_id, n_turns, turns_sha256 (role and text, each with a line
    break), loss_chars and loss_sha256 (unescaped text under the loss flag),
    formatted_chars and turns_in_order.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for conv_id, segments, in_order in zip(batch["conv_id"], batch["segments"], batch["in_order"],
                                                   strict=True):
                if now is None or now["conv_id"] != conv_id:
                    if now is not None:
                        done.append(now)
                    now = {"conv_id": conv_id, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                           "loss": hashlib.sha256(), "formatted_chars": 0, "turns_in_order": True}
                text = "".join(s["text"] for s in segments)
                for role, said in template.turns(text):
                    now["n_turns"] += 1
                    now["turns"].update(f"{role}\n{said}\n".encode())
                learnt = unescape("".join(s["text"] for s in segments if s["loss"]))
                now["loss"].update(learnt.encode())
                now["loss_chars"] += len(learnt)
                now["formatted_chars"] += len(text)
                now["turns_in_order"] &= bool(in_order)
            yield _digests(done)
        if now is not None:
            yield _digests([now])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (_by_conversation(formatted, "position")
            .mapInPandas(run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long, turns_in_order boolean")
            .withColumn("conv_id", F.col("conv_id").cast(kind)))


def _digests(done: list[dict]) -> pd.DataFrame:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
               "turns_in_order"]
    return pd.DataFrame([d | {"turns_sha256": d["turns"].hexdigest(), "loss_sha256": d["loss"].hexdigest()}
                         for d in done], columns=columns)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each from what the formatted text holds."""
    return read_chats(format_chats(turns))
