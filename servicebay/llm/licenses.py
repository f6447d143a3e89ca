"""Licence detection with ordered signature rules, in DataFrame operations only.

A text is lower-cased (A-Z) and reduced to its words.  Each rule is a regular
expression over those words with a keyword, a label and a priority.  A rule
runs only on texts that hold its keyword, and texts without any keyword are
not looked at.  Where detections overlap, one that lies
within another of higher priority, or within a longer one of equal priority,
is suppressed.

Everything happens inside the row of its document: nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word: anything between ASCII characters that are neither digits nor letters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Exact phrases whose every occurrence counts, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licence names by label, as patterns over words, the most specific first.
NAMES = {
    "agpl-3": ["gnu affero general public license( version 3| v3)?", "agpl( v)?( ?3)?( 0)?"],
    "lgpl-2.1": ["gnu lesser general public license (version |v)2 1", "lgpl( v)? ?2 1"],
    "lgpl-3": ["gnu lesser general public license( version 3| v3)?", "lgpl( v)?( ?3)?( 0)?"],
    "gpl-2": ["gnu general public license (version |v)2( 0)?", "gpl( v)? ?2( 0)?"],
    "gpl-3": ["gnu general public license( version 3| v3)?( 0)?", "gpl( v)?( ?3)?( 0)?"],
    "apache-1.1": ["apache( software)? license( version)? 1 1"],
    "apache-2": ["apache( software)? license( version)?( 2)?( 0)?", "apache 2( 0)?"],
    "mit": ["mit license", "mit", "expat license"],
    "bsd-2": ["bsd 2 clause( license)?", "simplified bsd( license)?"],
    "bsd-3": ["bsd 3 clause( license)?", "(new|modified|revised) bsd( license)?"],
    "bsd": ["bsd( style)? license", "bsd"],
    "mpl-2": ["mozilla public license( version| v)?( 2)?( 0)?", "mpl 2( 0)?"],
    "epl-2": ["eclipse public license( version| v)? 2( 0)?", "epl 2( 0)?"],
    "epl-1": ["eclipse public license( version| v)?( 1)?( 0)?", "epl 1( 0)?"],
    "isc": ["isc license", "isc"],
    "zlib": ["zlib( libpng)? license", "zlib"],
    "unlicense": ["unlicense"],
    "artistic-2": ["artistic license( version)?( 2)?( 0)?"],
    "boost-1": ["boost software license( version)?( 1)?( 0)?", "bsl 1 0"],
    "odbl": ["open database license", "odbl( 1 0)?"],
    "ofl": ["sil open font license( version)?( 1 1)?", "ofl( 1 1)?"],
    "cc0": ["cc0( 1 0)?( universal)?", "creative commons zero"],
    "cc-by-nc-nd": ["cc by nc nd( [1-4] 0)?", "creative commons attribution noncommercial no ?deriv\\w*"],
    "cc-by-nc-sa": ["cc by nc sa( [1-4] 0)?", "creative commons attribution noncommercial share ?alike"],
    "cc-by-nc": ["cc by nc( [1-4] 0)?", "creative commons attribution non ?commercial"],
    "cc-by-nd": ["cc by nd( [1-4] 0)?", "creative commons attribution no ?deriv\\w*"],
    "cc-by-sa": ["cc by sa( [1-4] 0)?", "creative commons attribution share ?alike"],
    "cc-by": ["cc by( [1-4] 0)?", "creative commons attribution"],
    "public-domain": ["public domain"],
    "proprietary": ["proprietary license", "all rights reserved"],
}
#: Wordings around a name: pattern, priority, certainty.
FRAMES = [
    ("spdx license identifier {}", 5, 1.0),
    ("(licensed|released|distributed|available|published|provided|redistributed?|covered|dual licensed) "
     "(under|by|with|as)( the)?( terms of)?( the)? {}( license)?( version [0-9]+)?", 4, 0.95),
    ("(under|subject to)( the)?( terms of)?( the)? {}( license)?", 3, 0.9),
    ("license(d)?( is| type| name)? {}", 3, 0.85),
    ("{}( licensed| license terms| license text| license)", 2, 0.7),
]
#: Words that too many texts hold to tell where a rule can match.
COMMON = frozenset("all open public simplified the under".split())
#: Names that say enough without any wording around them.
PLAIN = (1, 0.5)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int
    certainty: float


def _keyword(pattern: str) -> str:
    """The first word, common ones aside, that every match of ``pattern`` holds."""
    return next(w for w in re.sub(r"\([^)]*\)\??", " ", pattern).split() if w.isalnum() and w not in COMMON)


def license_rules() -> list[Rule]:
    """All rules: each name in each wording, then names of several words alone."""
    rules = []
    for label, names in NAMES.items():
        for name in names:
            keyword = _keyword(name)
            for frame, priority, certainty in FRAMES:
                rules.append(Rule(label, keyword, frame.format(f"({name})"), priority, certainty))
            if " " in name.split("(")[0].strip():
                rules.append(Rule(label, keyword, name, *PLAIN))
    rules += [Rule("unknown", verb, f"{verb} under", 0, 0.2) for verb in ("licensed", "released")]
    return rules


def any_keyword(rules: list[Rule]) -> str:
    """Pattern that finds a word beginning with a keyword of a rule or base phrase, in any case."""
    keywords = sorted({r.keyword for r in rules} | set(map(_keyword, BASE_PHRASES)))
    return rf"(?i)(?:^|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?:{'|'.join(keywords)})"


def _spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" ")))


def _places(words: Column, pattern: Column) -> Column:
    """(start, end) in words of every match of ``pattern``; words are framed by single spaces."""
    whole = F.concat(F.lit(" (?:"), pattern, F.lit(")(?= )"))
    hits = F.regexp_extract_all(words, whole, F.lit(0))
    gaps = F.split(words, whole)
    # Words before the i-th match: those in the i + 1 gaps and the i matches before it.
    total = lambda part: F.aggregate(part, F.lit(0), lambda n, t: n + _spaces(t))
    return F.transform(hits, lambda hit, i: F.struct(
        (total(F.slice(gaps, 1, i + 1)) + total(F.slice(hits, 1, i))).alias("start"),
        (total(F.slice(gaps, 1, i + 1)) + total(F.slice(hits, 1, i + 1))).alias("end")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions of every document (doc_id, text).

    Gives n_words; for the base phrases their number of places, first and last
    start (in words from 0, null if none) and labels; labels with those of the
    rules added; detections (label, start, end, priority, certainty); score,
    the highest certainty.  Null text counts as empty.  Labels are sorted and
    joined by commas, empty if none.  Every row gives one row.
    """
    rules = license_rules()
    table = F.array(*[F.struct(*[F.lit(getattr(r, c)).alias(c) for c in Rule.__dataclass_fields__]) for r in rules])
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.when(F.col("text").rlike(any_keyword(rules)),
                   F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, GAP, " ")), F.lit(" ")))
    counted = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                       words.alias("words")))
    starts = lambda label: lambda p: F.struct(p["start"].alias("start"), F.lit(label).alias("label"))
    base = F.flatten(F.array(*[F.transform(_places(F.col("words"), F.lit(phrase)), starts(label))
                               for phrase, label in BASE_PHRASES.items()]))
    able = F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"]))
    found = F.flatten(F.transform(able, lambda r: F.transform(
        _places(F.col("words"), r["pattern"]),
        lambda p: F.struct(r["label"].alias("label"), p["start"].alias("start"), p["end"].alias("end"),
                           r["priority"].alias("priority"), r["certainty"].alias("certainty")))))
    inside = lambda a, b: (b["start"] <= a["start"]) & (b["end"] >= a["end"]) & (
        (b["priority"] > a["priority"]) | ((b["priority"] == a["priority"])
                                           & (b["end"] - b["start"] > a["end"] - a["start"])))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = lambda kind: F.expr(f"cast(array() as array<struct<{kind}>>)")
    labels = lambda c: F.transform(c, lambda d: d["label"])
    return (counted
            .withColumn("base", F.coalesce(base, none("start:int,label:string")))
            .withColumn("found", F.coalesce(found, none(
                "label:string,start:int,end:int,priority:int,certainty:double")))
            .withColumn("detections", F.filter("found", lambda a: ~F.exists("found", lambda b: inside(a, b))))
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(F.transform("base", lambda d: d["start"])).cast("long").alias("first_word"),
                    F.array_max(F.transform("base", lambda d: d["start"])).cast("long").alias("last_word"),
                    joined(labels("base")).alias("base_labels"),
                    joined(F.concat(labels("base"), labels("detections"))).alias("labels"),
                    F.coalesce(F.array_max(F.transform("detections", lambda d: d["certainty"])), F.lit(0.0))
                    .alias("score"), "detections"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
