"""Page addresses judged by host rules and a weighted vocabulary.

A rule names a host suffix and a path prefix and settles every address it fits;
the longest fitting rule wins.  All other addresses are searched for the terms
of a vocabulary by one Aho-Corasick pass over all that follows the scheme, query
and fragment too.  One strict term, or several distinct soft terms, rejects an
address.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources.tables import load

#: Host, "/" and path prefix of every rule, and its verdict.
HOST_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: One of these rejects an address.
STRICT_TERMS = (
    "camgirls", "casino", "cheap-pills", "escort", "escorts", "hardcore", "hentai", "malware", "phishing", "porn",
    "porno", "spam-farm", "viagra", "warez", "xxx",
)

#: So many different ones of these reject an address.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "cheap", "crack", "dating", "discount", "farm", "free", "hot", "jackpot",
    "keygen", "loan", "loans", "nude", "pills", "poker", "replica", "sex", "sexy", "slots", "spam", "torrent", "win",
)
SOFT_LIMIT = 2


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(df: DataFrame, url: str) -> DataFrame:
    """Add ``address`` (all behind "://"), its ``host`` (A-Z lower-cased) and ``path``; they are empty for NULL and for text without "://"."""
    after = F.when(F.col(url).contains("://"), F.expr(f"substring({url}, locate('://', {url}) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract("address", "^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract("address", "^[^/?#]*([^?#]*)", 1)
    return df.withColumn("address", after).withColumns({"host": host, "path": path})


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or NULL: its host or a subdomain of it, and its path as a prefix."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        result = F.when(fits, F.lit(rule)).otherwise(result)
    return result


def term_automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for weight, group in ((1, soft), (0, strict)):
        for term in group:
            terms.add_word(term.lower(), (term.lower(), not weight))
    terms.make_automaton()
    return terms


def count_terms(terms: ahocorasick.Automaton, text: str) -> tuple[int, int]:
    """Distinct strict and soft terms in lower-case ``text`` that no letter or digit touches."""
    strict, soft = set(), set()
    for end, (term, is_strict) in terms.iter(text):
        start = end - len(term) + 1
        if (start and text[start - 1].isalnum()) or text[end + 1 : end + 2].isalnum():
            continue
        (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = HOST_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """One row for each page: host, path, the rule that settled it (or NULL), verdict and term counts.

    Repeated rows stay repeated and other columns are dropped.  An address
    without a host fits no rule, holds no term, and is allowed.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = term_automaton(strict, soft)
        for batch in batches:
            found = [count_terms(terms, address.lower()) for address in batch.column("address").to_pylist()]
            counts = [pa.array([f[k] for f in found], pa.int32()) for k in (0, 1)]
            kept = ["page_id", "host", "path", "rule"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *counts], [*kept, "n_strict", "n_soft"])

    split = (
        split_url(pages.select(F.col("page_id").cast("long").alias("page_id"), "url"), "url")
        .drop("url")
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    )
    counted = split.mapInArrow(search, "page_id long, host string, path string, rule string, n_strict int, n_soft int")
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return counted.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"), "n_strict", "n_soft")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every row of ``pages``."""
    return judge_urls(load(spark, root, "pages"))
