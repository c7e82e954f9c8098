"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Classification uses only column expressions, so it needs neither a Python worker nor a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import ascii_lower
from formcast.llm.logistic import LinearModel, fit_logistic
from formcast.llm.samples import sample_by_hash

ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_ROWS = 100_000
GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lower-cased ``host`` after the first ``://``, and the ``path`` after it.

    The host ends at ``/``, and both end at ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _hashed_ngrams(col_name: str, length: int, width: int) -> Column:
    # Normalise separators so that "cheap-pills.x" and "x.cheap_pills" share n-grams.
    text = F.regexp_replace(
        F.concat(F.lit("."), F.lower(col_name), F.lit(".")), "[-_./]+", "."
    )
    ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."))
    return F.transform(
        ngrams, lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), F.lit(width))
    )


def _extract_features(width: int) -> tuple[Column, Column]:
    """Return the feature indices for ``host`` and ``path``, and a length normalisation factor."""
    ngrams = (
        _hashed_ngrams(col_name, n, width)
        for col_name in ("host", "path")
        for n in GRAM_LENGTHS
    )
    approx_ngram_count = len(GRAM_LENGTHS) * (F.length(F.concat("host", "path")) + 1)
    return F.concat(*ngrams), 1 / F.sqrt(approx_ngram_count)


def fit_url_model(
    labelled_urls: DataFrame,
    width: int = 1 << 15,
    penalty: float = 0.02,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> LinearModel:
    """Fit a model with ``width`` hashed features on rows with a ``url`` and a ``blocked`` label.

    At most ``max_training_rows`` distinct URLs are used. Rows with a null in either column are
    dropped, and the labels of duplicate URLs are averaged.
    """
    valid_rows = labelled_urls.select("url", F.col("blocked").cast("double")).dropna()
    urls = valid_rows.groupBy("url").agg(F.avg("blocked").alias("label"))
    parsed_urls = sample_by_hash(urls, "url", max_training_rows).withColumns(
        host_and_path(F.col("url"))
    )
    features, value = _extract_features(width)
    examples = parsed_urls.select(features, value, "label", F.lit(1.0))
    return fit_logistic(
        examples.toDF("features", "value", "label", "weight"), width, penalty
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"Rule {rule!r} must {ALLOW} or {BLOCK}, not {rules[rule]!r}"
            )
        domain, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(
            ascii_lower(F.lit(f".{domain}"))
        )
        is_match &= F.col("path").startswith(slash + path)
        candidates.append(F.when(is_match, F.struct(F.lit(rule), F.lit(rules[rule]))))
    return F.coalesce(*candidates, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def with_url_verdicts(
    pages: DataFrame, model: LinearModel, rules: Mapping[str, str]
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    ``rules`` maps a host and path prefix, such as ``example.org/shop/``, to allow or block. A rule
    matches that path prefix on its host and all subdomains. The longest rule takes precedence, and
    block wins ties. Rules are inlined into the query plan, so use them for manual overrides and
    supply long lists as training examples instead.

    If no rule matches, a URL is blocked when ``block_score`` exceeds 0.5. A null or malformed URL
    has an empty host and path, and is scored by the model's intercept. Each row is classified
    independently, without truncating its URL. Empty input gives empty output. Existing columns are
    overwritten only if they share a name with an output column.
    """
    scored = pages.withColumns(host_and_path(F.col("url")))
    scored = scored.withColumn(
        "block_score", model.probability(*_extract_features(len(model.weights)))
    )
    matched_rule = _longest_matching_rule(rules)
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], model_verdict),
        }
    )
