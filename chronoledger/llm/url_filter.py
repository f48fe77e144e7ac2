"""Allow or block URLs using site rules and a weighted term blocklist.

A single Aho-Corasick pass finds every blocklist term in a URL, regardless of the number of terms.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.columns import valid_utf8, with_fields
from chronoledger.llm.workers import iter_texts, prepare_workers

# Terms for which a single match identifies an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    *("camgirl", "camgirls", "hentai", "porn", "porno", "sexcam", "sexcams", "xxx"),
    *("onlinecasino", "onlinepoker", "sportsbook"),
    *("cialis", "kamagra", "levitra", "viagra"),
    *("keygen", "warez"),
)

# Terms that also have legitimate uses, weighted by signal strength.
SOFT_TERMS = {
    **dict.fromkeys(
        ("adult", "betting", "casino", "erotic", "escort", "gambling"), 1.5
    ),
    **dict.fromkeys(("nude", "payday", "pills", "sex", "spam"), 1.5),
    **dict.fromkeys(
        ("ads", "bet", "bets", "crack", "dating", "jackpot", "loans", "lottery"), 1.0
    ),
    **dict.fromkeys(
        ("pharmacy", "poker", "replica", "roulette", "slots", "torrent"), 1.0
    ),
    **dict.fromkeys(("track", "tracker", "webcam"), 1.0),
    **dict.fromkeys(
        ("bonus", "cheap", "click", "farm", "free", "hot", "win", "x"), 0.5
    ),
}

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "soft_weight": pa.float64()}
)


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL on any strict term, or when its distinct soft terms meet both thresholds."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_soft_weight: float = 2.0


@dataclass(frozen=True)
class SiteRule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host and path, such as ``example.net/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist | None = None,
) -> DataFrame:
    """Add ``host, path, strict_hits, soft_hits, soft_weight, rule, verdict`` to rows with ``url``.

    The longest matching rule sets the verdict, and ties go to the earlier rule. If no rule matches,
    ``rule`` is null and the blocklist applies. Terms are matched against the whole percent-decoded,
    lowercased URL. Each term counts once, and only where it is not adjacent to a letter.

    A URL that is null or has no ``://`` gets an empty host and path, and null URLs are allowed.
    Rows are classified independently, so duplicates are kept and empty input produces empty output.
    """
    blocklist = blocklist or TermBlocklist()
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("strict_hits int, soft_hits int, soft_weight double")
    def count_hits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(blocklist)
        for urls in batches:
            yield pa.array(
                [_count_hits(automaton, url) for url in iter_texts(urls)], _HITS_TYPE
            )

    url = valid_utf8("url")
    host = F.regexp_extract(url, _URL_PARTS, 1)
    url_parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, _URL_PARTS, 2),
    }
    pages_with_hits = with_fields(pages.withColumns(url_parts), count_hits_udf(url))
    return with_fields(pages_with_hits, _resolve_verdict(rules, blocklist))


def _resolve_verdict(rules: Sequence[SiteRule], blocklist: TermBlocklist) -> Column:
    """Return a struct column with the applied ``rule``, if any, and the ``verdict``."""

    def build_verdict(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    dotted_host = F.concat(F.lit("."), "host")
    rule_verdicts = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            build_verdict(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    is_blocked = (F.col("strict_hits") > 0) | (
        (F.col("soft_hits") >= blocklist.min_soft_hits)
        & (F.col("soft_weight") >= blocklist.min_soft_weight)
    )
    return F.coalesce(
        *rule_verdicts,
        build_verdict(None, F.when(is_blocked, "block").otherwise("allow")),
    )


def _build_automaton(blocklist: TermBlocklist) -> ahocorasick.Automaton:
    """Build an automaton that yields ``(term, weight)``, with weight None for strict terms."""
    automaton = ahocorasick.Automaton()
    for term, weight in {**blocklist.soft, **dict.fromkeys(blocklist.strict)}.items():
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def _count_hits(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int, float]:
    text = f" {unquote(url).lower()} "
    matches = {
        term: weight
        for end, (term, weight) in (automaton.iter(text) if len(automaton) else ())
        if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
    }
    soft_weights = [weight for weight in matches.values() if weight is not None]
    return len(matches) - len(soft_weights), len(soft_weights), sum(soft_weights)
