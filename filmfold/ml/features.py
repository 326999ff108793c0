"""Model inputs: TF-IDF of the search text, standardised numerics, the seeded split.

Long-format operators (one row per movie and term) stay distributed end to end:
document frequencies are a ``groupBy(term)``, the per-movie norm a window over
one movie's terms.  ``filmfold.ml.transform`` groups them into vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.hashing import seeded_hash
from filmfold.functions.ordering import with_global_rank
from filmfold.operators.features import WHITESPACE_RUN

# Terms: maximal runs of two or more Unicode letters, digits or underscores, lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
NUMERIC_FEATURES = ["runtime", "popularity", "release_year"]
TEST_SHARE = 0.2
SPLIT_SEED = 42


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def term_counts(docs: DataFrame, text_col: str = "search_text") -> DataFrame:
    """(id, term, tf): occurrences of each term in each movie's text."""
    return (
        docs.select("id", F.explode(tokens(F.col(text_col))).alias("term"))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequencies(counts: DataFrame) -> DataFrame:
    """(term, df): the number of movies containing each term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_column(n: int) -> Column:
    """Smoothed inverse document frequency: ln((1 + n) / (1 + df)) + 1."""
    return F.log((F.lit(1.0 + n)) / (F.col("df") + 1.0)) + 1.0


def tfidf_vectors(docs: DataFrame, fit_docs: DataFrame | None = None, text_col: str = "search_text") -> DataFrame:
    """(id, term, weight): L2-normalised TF-IDF in long format; df and n come from ``fit_docs``."""
    fit = docs if fit_docs is None else fit_docs
    n = fit.count()
    fit_df = document_frequencies(term_counts(fit, text_col))
    counts = term_counts(docs, text_col)
    # Terms unknown to the fitted vocabulary carry no weight.
    weighted = counts.join(fit_df, "term").withColumn("w", F.col("tf") * idf_column(n))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return weighted.select("id", "term", (F.col("w") / norm).alias("weight"))


def vocabulary(docs: DataFrame, text_col: str = "search_text") -> DataFrame:
    """(term, df, index): terms numbered from 0 by df descending, then term ascending in byte order."""
    vocab = document_frequencies(term_counts(docs, text_col))
    ranked = with_global_rank(vocab, [F.desc("df"), F.asc("term")], name="_r")
    return ranked.select("term", "df", (F.col("_r") - 1).cast("int").alias("index"))


def numeric_stats(movies: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each numeric feature, unknowns read as 0; deviation 0 becomes 1."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
    row = movies.agg(
        *[F.avg(x).alias(f"m_{c}") for x, c in zip(filled, NUMERIC_FEATURES)],
        *[F.stddev_pop(x).alias(f"s_{c}") for x, c in zip(filled, NUMERIC_FEATURES)],
    ).first()
    out = {}
    for c in NUMERIC_FEATURES:
        mean = row[f"m_{c}"] or 0.0
        sd = row[f"s_{c}"]
        out[c] = (float(mean), float(sd) if sd else 1.0)
    return out


def z_columns(stats: dict[str, tuple[float, float]]) -> list[Column]:
    return [
        ((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias(f"{c}_z")
        for c, (m, s) in stats.items()
    ]


def standardize_numerics(movies: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """(id, runtime_z, popularity_z, release_year_z) with statistics from ``fit`` (all movies by default)."""
    stats = numeric_stats(movies if fit is None else fit)
    return movies.select("id", *z_columns(stats))


def model_features(movies: DataFrame, text_col: str = "search_text") -> DataFrame:
    """(id, feature_index, value): text weights at their vocabulary index, then the three z-scores."""
    weights = tfidf_vectors(movies, text_col=text_col)
    vocab = vocabulary(movies, text_col)
    size = vocab.count()
    text = weights.join(vocab.select("term", "index"), "term").select(
        "id", F.col("index").alias("feature_index"), F.col("weight").alias("value")
    )
    z = standardize_numerics(movies)
    numeric = z.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(size + i).alias("feature_index"), F.col(f"{c}_z").alias("value")) for i, c in enumerate(NUMERIC_FEATURES)])
        ).alias("f"),
    ).select("id", "f.feature_index", "f.value")
    return text.unionByName(numeric).filter(F.col("value") != 0).select(
        "id", F.col("feature_index").cast("int"), F.col("value").cast("double")
    )


def is_test(share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """True when the seeded hash of id falls in the lowest ``share`` of 32-bit values."""
    return (seeded_hash(F.col("id"), seed) < F.lit(int(share * 2**32))).alias("is_test")


def train_test_split(movies: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """(id, is_test) of every movie."""
    return movies.select("id", is_test(share, seed))


def text_without_genres(keywords_text: str = "keywords_text") -> Column:
    """Search text built from synopsis, tagline and keyword names only, normalised like search_text."""
    joined = F.concat_ws(" ", "overview", "tagline", keywords_text)
    return F.trim(F.regexp_replace(joined, WHITESPACE_RUN, " "))
