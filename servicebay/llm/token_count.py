"""Token counts of whole texts through the whole-token shortcut.

Most words of a text are vocabulary entries.  For each entry we prove once,
with the tokenizer itself, that its string encodes alone as exactly that one
token; such a pre-token then counts 1 without any merging, and only the rest
goes through the tokenizer's merges.  The costs of pieces between spaces are
remembered, so a frequent word is split and counted once per worker.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.storage import load_tokenizer, tokenizer_json


def whole_tokens(tokenizer: str) -> frozenset[str]:
    """Strings proven to be one pre-token that encodes as one token of the vocabulary."""
    loaded = load_tokenizer(tokenizer)
    ids = sorted(loaded.get_vocab(with_added_tokens=False).values())
    texts = [loaded.decode([i], skip_special_tokens=False) for i in ids]
    encoded = loaded.encode_batch_fast(texts, add_special_tokens=False)
    split = loaded.pre_tokenizer.pre_tokenize_str
    return frozenset(text for i, text, found in zip(ids, texts, encoded, strict=True)
                     if found.ids == [i] and len(split(text)) == 1)


class TokenCounter:
    """Counts tokens; ``whole`` comes from :func:`whole_tokens` of the same tokenizer."""

    REMEMBERED, SHORT, LONG = 350_000, 6, 40
    #: A word of Latin letters is one pre-token, a full stop or comma after it another.
    WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, tokenizer: str, whole: frozenset[str]):
        self.tokenizer, self.whole = load_tokenizer(tokenizer), whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge, self.space = self.tokenizer.model.tokenize, self.split(" ")[0][0]
        self.bare: dict[str, int] = {}    # cost of a piece
        self.spaced: dict[str, int] = {}  # cost of a piece with the space before it
        self.newline = self.cost("\n")

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def cost(self, piece: str) -> int:
        """Tokens of a piece: 1 per whole token, the merges' count for the rest."""
        if word := self.WORD.fullmatch(piece):
            return self.word_cost(word[1]) + (self.word_cost(word[2]) if word[2] else 0)
        if any(s in piece for s in self.special):
            return self.merged(piece)
        parts = (piece[a:b] for _, (a, b) in self.split(piece))
        return sum(1 if p in self.whole else self.merged(p) for p in parts)

    def word_cost(self, word: str) -> int:
        """Merges of one pre-token; ASCII letters are spelled alike in the vocabulary."""
        if word in self.whole:
            return 1
        if word.isascii():
            return len(self.merge(word.replace(" ", self.space)))
        return self.merged(word)

    def _sum(self, pieces: list[str], known: dict[str, int], before: str) -> int:
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            pass
        total = 0
        for piece in pieces:
            if (n := known.get(piece)) is None:
                n = self.cost(before + piece)
                if len(piece) <= self.LONG:
                    if len(known) >= self.REMEMBERED:  # frequent words are short
                        kept = {p: c for p, c in known.items() if len(p) <= self.SHORT}
                        known.clear()
                        known.update(kept if len(kept) < self.REMEMBERED // 2 else {})
                    known[piece] = n
            total += n
        return total

    #: A pre-token starts at a lone space or line break between other characters.
    LONE_SPACE, DOUBLE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s|^\s|\s$")

    def count(self, text: str) -> int:
        if any(s in text for s in self.special) and any(" " in s or "\n" in s for s in self.special):
            return self.merged(text)
        if self.DOUBLE.search(text):
            first, *rest = self.LONE_SPACE.split(text)
            return self._sum([first], self.bare, "") + self._sum(rest, self.spaced, " ")
        firsts, rests = [], []
        lines = text.split("\n")
        for line in lines:
            first, *rest = line.split(" ")
            firsts.append(first)
            rests += rest
        return (self._sum(firsts, self.bare, "") + self._sum(rests, self.spaced, " ")
                + self.newline * (len(lines) - 1))


@functools.lru_cache(maxsize=2)
def _counter(tokenizer: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(tokenizer, whole)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the document exceeds ``limit`` tokens.

    Null text counts as empty (0 bytes, 0 tokens).  Special strings inside a
    text count as the tokenizer treats them by default.  Every row gives one
    row; no text is shuffled.
    """
    # Both as large as the vocabulary.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(tokenizer)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(*shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(t) for t in batch["text"]]})

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInPandas(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        tokenizer_json("byte_bpe_50k.json"))
