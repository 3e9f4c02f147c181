"""URL verdicts from hand-written rules and from the reputation of hosts, learnt from labelled pages.

A host's share of bad pages is estimated with a beta-binomial prior taken from
its registered domain, whose own prior comes from its suffix, and that one's
from all pages. How strongly each level holds its children together is read off
the spread of their shares. A host is blocked if the lower bound of its share,
not the estimate alone, is too high; so few bad pages don't condemn a host, and
a new host is judged by its relatives.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.busy_keys import join_busy

# Suffixes of two labels under which anyone can register a name.
SHARED_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br", "co.in", "github.io", "blogspot.com")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for texts without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of `rules` (written host/path) that fits the host or a parent domain, and the start of the path; else null."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r.index("/"))):
        domain, start = rule.split("/", 1)
        fits = (host == domain) | host.endswith("." + domain)
        found.insert(-1, F.when(fits & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*found)


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("bad", "judged", "children")])


def _strength(rows: DataFrame) -> float:
    """Pages that a prior counts for, from how far the shares of `rows` lie from their `prior` beyond chance."""
    share, spread = F.col("bad") / F.col("judged"), F.col("prior") * (1 - F.col("prior"))
    beyond, possible = rows.where("judged > 1").agg(
        F.sum((share - F.col("prior")) ** 2 - spread / F.col("judged")), F.sum(spread * (1 - 1 / F.col("judged")))
    ).first()
    alike = min(max(beyond / possible, 0.001), 0.5) if possible else 0.5
    return 1 / alike - 1


def _shrunk(rows: DataFrame) -> DataFrame:
    """`rows` with their `share` of bad pages, drawn towards `prior`, and the `strength` of that."""
    strength = F.lit(_strength(rows))
    share = (F.col("bad") + strength * F.col("prior")) / (F.col("judged") + strength)
    return rows.withColumns({"strength": strength, "share": share})


def beta_quantile(a: np.ndarray, b: np.ndarray, q: float) -> np.ndarray:
    """Quantiles of beta distributions, by summing their density over a grid of log-odds."""
    a, b = a[:, None], b[:, None]
    centre, width = np.log(a / b) - 1 / a + 1 / b, np.sqrt(1 / a + 1 / a**2 + 1 / b + 1 / b**2)
    odds = centre + width * np.linspace(-10, 10, 513)
    density = a * odds - (a + b) * np.logaddexp(0, odds)
    below = np.exp(density - density.max(axis=1, keepdims=True)).cumsum(axis=1)
    at = (below < q * below[:, -1:]).sum(axis=1)
    return 1 / (1 + np.exp(-odds[np.arange(len(odds)), at]))


def host_shares(pages: DataFrame, sure: float = 0.95, suffixes: tuple[str, ...] = SHARED_SUFFIXES) -> DataFrame:
    """(host, pages, judged, share, least_share) for every host of `pages` (columns host, bad).

    `bad` is 1 or true for a bad page, 0 or false for a good one, null for one
    without a label. `share` estimates the host's share of bad pages; it is over
    `least_share` with probability `sure`. Without any label all shares rest on
    an even prior. An empty table gives no rows.
    """
    bad = F.col("bad").cast("int")
    two = F.substring_index("host", ".", -2)
    labels = F.when(two.isin(*suffixes), 2).otherwise(1)
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("pages"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad"), F.count(bad).alias("judged")
    ).withColumns({
        "suffix": F.when(labels == 2, two).otherwise(F.substring_index("host", ".", -1)),
        "domain": F.when(labels == 2, F.substring_index("host", ".", -3)).otherwise(two),
        "children": F.lit(1),
    }).checkpoint()
    domains = _totals(hosts, "domain", "suffix")
    ends = _totals(domains, "suffix")
    bad_all, judged_all = ends.agg(F.sum("bad"), F.sum("judged")).first()
    ends = _shrunk(ends.withColumn("prior", F.lit(((bad_all or 0) + 1) / ((judged_all or 0) + 2))))
    domains = _shrunk(join_busy(domains, ends.select("suffix", "children", F.col("share").alias("prior")), "suffix", "children"))
    hosts = _shrunk(join_busy(hosts, domains.select("domain", "children", F.col("share").alias("prior")), "domain", "children"))

    @F.pandas_udf("double")
    def least(bad: pd.Series, judged: pd.Series, prior: pd.Series, strength: pd.Series) -> pd.Series:
        a, b = (bad + prior * strength).to_numpy(), (judged - bad + (1 - prior) * strength).to_numpy()
        parts = [beta_quantile(a[i : i + 1000], b[i : i + 1000], 1 - sure) for i in range(0, len(a), 1000)]
        return pd.Series(np.concatenate(parts or [a]))

    return hosts.select("host", "pages", "judged", "share", least("bad", "judged", "prior", "strength").alias("least_share"))


def url_verdicts(
    pages: DataFrame, labels: DataFrame, rules: dict[str, str], most_bad: float = 0.5, suffixes: tuple[str, ...] = SHARED_SUFFIXES
) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of `pages` (columns page_id, url).

    `rules` maps host/path to allow or block; a short list, written by hand. The
    longest one that fits decides. Without one, a page is blocked if its host's
    share of bad pages is almost surely over `most_bad`. `labels` (columns
    host, bad) are pages that were judged; hosts that none of `pages` has don't
    matter. URLs without a host share the empty one. Repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    seen = urls.select("host", F.lit(None).cast("int").alias("bad"))
    judged = labels.select("host", F.col("bad").cast("int").alias("bad")).where("host is not null")
    shares = host_shares(seen.union(judged), suffixes=suffixes).select(
        "host", "pages", F.col("share").alias("bad_share"), (F.col("least_share") > most_bad).alias("_bad")
    ).checkpoint()
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    ruled = F.create_map(*[F.lit(text) for pair in rules.items() for text in pair])[F.col("rule")] if rules else F.lit(None)
    return join_busy(urls, shares, "host", "pages").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, F.when(F.col("_bad"), "block").otherwise("allow")).alias("verdict"), "bad_share"
    )
