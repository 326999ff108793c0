"""Named queries over a landing folder.

Each function takes a SparkSession and the folder holding the landing tables
(``movie_files``, ``language_codes`` and the ingest logs) and returns a
DataFrame.  The silver, gold and serving layers are derived from the landed
documents on the way; jobs that write layers live in ``filmfold.plans``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.operators import clean, features, history, ingest, nested, raw, search, serving, similar, stats
from filmfold.ml import features as MF
from filmfold.ml import labels as ML
from filmfold.ml import metrics as MM
from filmfold.plans import landing as landing_plans
from filmfold.plans.catalogue import Catalogue, spread
from filmfold.plans.store import LayerStore
from filmfold.sources import landing

# ------------------------------------------------------------------ raw documents


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed paths in source order, flagged valid when the body is one JSON object."""
    return raw.read_raw(Catalogue(spark, folder).records)


def corrupt_records(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Write the quarantine of landed files that are not one JSON object, with the reason."""
    store = store or _store(spark)
    store.publish(landing_plans.QUARANTINE, {"files": Catalogue(spark, folder).quarantine})
    return store.read(landing_plans.QUARANTINE, "files")


def write_raw(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Land the accepted records, one line of JSON per movie; returns all that the store holds."""
    return landing_plans.land(landing.movie_files(spark, folder), store or _store(spark))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records lacking the required keys id or title."""
    return raw.require_fields(Catalogue(spark, folder).records)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Expected fields and nested keys no record has, and unexpected top-level keys."""
    return raw.schema_drift(Catalogue(spark, folder).records)


def accept_titled(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose title is a non-empty JSON string."""
    return raw.accept_titled(Catalogue(spark, folder).records)


# ------------------------------------------------------------------ silver


def clean_scalars(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty coerced scalars of every valid record with a usable id."""
    return clean.clean_scalars(Catalogue(spark, folder).records)


def id_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Null and surplus ids among the valid records, before de-duplication."""
    return clean.id_integrity(Catalogue(spark, folder).records)


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, the path of the version the silver table keeps and the number of versions."""
    return clean.dedup_keep_last(Catalogue(spark, folder).records)


def flatten_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, the collection of the last version that carries a collection object."""
    return clean.flatten_collection(Catalogue(spark, folder).records)


def silver_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The silver movies table, without writing it."""
    return Catalogue(spark, folder).silver_movies


def _child(table: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return Catalogue(spark, folder).children[table]

    run.__name__ = f"explode_{table}"
    run.__doc__ = f"The silver child table {table}, over all versions, first occurrence kept, with pos."
    return run


explode_genres = _child("genres")
explode_companies = _child("production_companies")
explode_countries = _child("production_countries")
explode_languages = _child("spoken_languages")
explode_keywords = _child("keywords")
explode_origin_country = _child("origin_country")


def movie_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's versions over its landings: stretches in which title, status, date, runtime and money stayed the same."""
    return history.movie_history(Catalogue(spark, folder).records)


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing run and scalar field, how many values were absent, null or unreadable."""
    return history.cleaning_losses(spread(landing.movie_files(spark, folder)))


DIMENSIONS = {
    "genre": "genres",
    "company": "production_companies",
    "country": "production_countries",
    "language": "spoken_languages",
    "keyword": "keywords",
}


def conform_entities(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Write a dimension table per kind of entity, with one agreed name per key; returns all of them read back."""
    store = store or _store(spark)
    children = Catalogue(spark, folder).children
    store.publish(
        "dimensions",
        {kind: nested.conform_names(children[table], nested.CHILD_BY_TABLE[table]) for kind, table in DIMENSIONS.items()},
    )
    read = [store.read("dimensions", kind).select(F.lit(kind).alias("kind"), "*") for kind in DIMENSIONS]
    return reduce(DataFrame.unionByName, read)


# ------------------------------------------------------------------ gold


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences of the six measures and how many values each moves."""
    return Catalogue(spark, folder).cap_report


def approx_cap_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Capping fences from approximate quartiles."""
    return Catalogue(spark, folder, approx=True).cap_report


def _gold_select(*cols: str):
    def pick(spark: SparkSession, folder: str) -> DataFrame:
        return Catalogue(spark, folder).gold_movies.select(*cols)

    return pick


def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, its movies with their mean rating and total capped revenue."""
    return serving.collection_summary(Catalogue(spark, folder).gold_movies)


def language_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's original language named in English; unknown codes stand for themselves."""
    return _gold_select("id", "original_language", "original_language_name")(spark, folder)


def money_features(spark: SparkSession, folder: str) -> DataFrame:
    """Profit, return on investment and decade on capped amounts."""
    return _gold_select("id", "profit", "roi", "decade")(spark, folder)


def runtime_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Right-closed runtime classes on the capped runtime."""
    return _gold_select("id", "runtime", "runtime_bucket")(spark, folder)


def weighted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Vote-weighted rating with the threshold m and the mean rating c."""
    cat = Catalogue(spark, folder)
    gold = cat.gold_movies
    s = features.weighted_rating_stats(gold, cat.approx).select(F.struct("m", "c").alias("s")).scalar()
    return gold.select("id", "weighted_rating", s["m"].alias("m"), s["c"].alias("c"))


def quantile_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Budget and revenue quantile tiers, unknown amounts counted as zero."""
    return _gold_select("id", "budget_tier", "revenue_tier")(spark, folder)


def entity_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, its genre names and keyword names joined in stored order."""
    cat = Catalogue(spark, folder)
    with_text = features.with_entity_text(cat.silver_movies.select("id"), cat.children["genres"], cat.children["keywords"])
    return with_text.select("id", "genres_text", "keywords_text")


def search_text(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised search string per movie."""
    return _gold_select("id", "search_text")(spark, folder)


def build_gold_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The gold movies table, without writing it."""
    return Catalogue(spark, folder).gold_movies


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Volume profile of the seven gold tables with exact distinct counts."""
    return features.profile_tables(Catalogue(spark, folder).gold_tables())


def approx_profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Volume profile of the seven gold tables with sketched distinct counts."""
    return features.profile_tables(Catalogue(spark, folder).gold_tables(), approx=True)


# ------------------------------------------------------------------ serving


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The served documents: gold movies with their child entities nested, without writing them."""
    return Catalogue(spark, folder).documents


def _serve(name: str):
    fn = getattr(serving, name)

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Catalogue(spark, folder).documents)

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


top_by_revenue = _serve("top_by_revenue")
genre_summary = _serve("genre_summary")
revenue_by_decade = _serve("revenue_by_decade")
top_companies = _serve("top_companies")
high_roi = _serve("high_roi")


# ------------------------------------------------------------------ exploration


def _explore(name: str, approx: bool = False):
    fn = getattr(stats, name)

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Catalogue(spark, folder, approx=approx).gold_movies)

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


histogram = _explore("histogram")
kde_curve = _explore("kde_curve")
releases_per_year = _explore("releases_per_year")
releases_per_decade = _explore("releases_per_decade")
rating_by_runtime = _explore("rating_by_runtime")
revenue_by_budget_tier = _explore("revenue_by_budget_tier")
roi_by_budget_tier = _explore("roi_by_budget_tier")
budget_revenue_points = _explore("budget_revenue_points")
vote_points = _explore("vote_points")
correlation_matrix = _explore("correlation_matrix")
seeded_sample = _explore("seeded_sample")


def central_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and exact median popularity and runtime of the gold catalogue."""
    return stats.central_tendency(Catalogue(spark, folder).gold_movies)


def approx_central_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and approximate median popularity and runtime."""
    return stats.central_tendency(Catalogue(spark, folder).gold_movies, approx=True)


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows per genre name in the silver genres table."""
    return stats.genre_counts(Catalogue(spark, folder).children["genres"])


def rating_by_top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of rating for the eight most frequent genres."""
    cat = Catalogue(spark, folder)
    return stats.rating_by_top_genres(cat.gold_movies, cat.children["genres"])


def unnested_children(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The child tables read back out of the served documents (the inverse of nesting)."""
    docs = Catalogue(spark, folder).documents
    out = {}
    for col, table in nested.EMBEDDED:
        out[table] = nested.unnest(docs, col, nested.CHILD_BY_TABLE[table])
    out["origin_country"] = nested.unnest(docs, "origin_countries", nested.CHILD_BY_TABLE["origin_country"])
    return out


# ------------------------------------------------------------------ incremental landing


def _logs(spark: SparkSession, folder: str):
    return (
        landing.ingest_runs(spark, folder),
        landing.title_listing(spark, folder),
        landing.fetch_attempts(spark, folder),
        landing.movie_files(spark, folder),
    )


def discover_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the ranked listing entries it selects."""
    runs, listing, _, _ = _logs(spark, folder)
    return ingest.discover_candidates(runs, listing)


def refresh_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed titles to fetch again first."""
    movies = Catalogue(spark, folder).silver_movies
    return ingest.refresh_queue(landing.ingest_runs(spark, folder), landing.title_listing(spark, folder), movies)


def pending_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the selected ids that still need fetching."""
    runs, listing, _, files = _logs(spark, folder)
    return ingest.pending_ids(runs, listing, files)


def attach_details(spark: SparkSession, folder: str) -> DataFrame:
    """Pending ids joined to the valid record their run landed."""
    runs, listing, _, files = _logs(spark, folder)
    return ingest.attach_details(runs, listing, files, Catalogue(spark, folder).records)


def ingest_landing(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Land what every run saved and write the manifest; returns the outcome of every selected id."""
    return landing_plans.ingest_runs(*_logs(spark, folder), store or _store(spark))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and status, the number of selected ids."""
    runs, listing, attempts, files = _logs(spark, folder)
    return ingest.ingest_manifest(ingest.ingest_landing(runs, listing, attempts, files), runs)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing run, detail-request outcomes and response times from the fetch log."""
    _, _, attempts, _ = _logs(spark, folder)
    return ingest.fetch_outcomes(attempts)


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing run, documents stamped before its start or after its stop."""
    runs, _, _, files = _logs(spark, folder)
    return ingest.late_landings(runs, files)


def chart_movement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each listed title climbed or fell since an earlier run's listing last showed it."""
    return ingest.chart_movement(landing.ingest_runs(spark, folder), landing.title_listing(spark, folder))


def resume_ingest(
    spark: SparkSession, folder: str, store: LayerStore | None = None, fetched: DataFrame | None = None
) -> DataFrame:
    """Land what was fetched for the interrupted run, end it if that was all, and return what it still has to fetch."""
    runs, listing, _, files = _logs(spark, folder)
    return landing_plans.resume_run(runs, listing, files, store or _store(spark), fetched)


# ------------------------------------------------------------------ model inputs and labels


def _learning(spark: SparkSession, folder: str, store: LayerStore | None = None):
    from filmfold.plans.learn import Learning

    return Learning(Catalogue(spark, folder), store)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the gold movies."""
    return MF.train_test_split(Catalogue(spark, folder).gold_movies)


def engagement_label(spark: SparkSession, folder: str) -> DataFrame:
    """Vote count strictly above its 70th percentile."""
    return ML.engagement_label(Catalogue(spark, folder).gold_movies)


def genre_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot genre targets over the sorted genre names."""
    cat = Catalogue(spark, folder)
    return ML.genre_multi_hot(cat.gold_movies, cat.children["genres"])


def revenue_tier_label(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue tier ordinal, 0 for Very Low to 4 for Very High."""
    return ML.revenue_tier_label(Catalogue(spark, folder).gold_movies)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each class of the engagement and revenue-tier targets."""
    gold = Catalogue(spark, folder).gold_movies
    return ML.label_distribution(ML.engagement_label(gold), ML.revenue_tier_label(gold))


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the engagement label on training rows."""
    gold = Catalogue(spark, folder).gold_movies
    rows = ML.engagement_label(gold).join(MF.train_test_split(gold), "id").filter(~F.col("is_test"))
    return ML.balanced_weights(rows.select("id", "label"), "label", k=2).select("id", "label", "weight")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalised TF-IDF of the search text in long format."""
    return MF.tfidf_vectors(Catalogue(spark, folder).gold_movies)


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies whose text is most like each movie's own."""
    return similar.similar(MF.tfidf_vectors(Catalogue(spark, folder).gold_movies))


def search_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """For every keyword, the ten movies whose text matches it best, tagged with it or not."""
    catalogue = Catalogue(spark, folder)
    return search.search(MF.tfidf_vectors(catalogue.gold_movies), catalogue.children["keywords"].select("keyword_name"))


def standardize_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of runtime, popularity and release year."""
    return MF.standardize_numerics(Catalogue(spark, folder).gold_movies)


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse feature vectors in long format: text weights, then the three z-scores."""
    return MF.model_features(Catalogue(spark, folder).gold_movies)


# ------------------------------------------------------------------ evaluation of rule-based predictions


def _rules(spark: SparkSession, folder: str, model: str = "popularity") -> DataFrame:
    from filmfold.plans.learn import rule_predictions

    return rule_predictions(Catalogue(spark, folder)).filter(F.col("model") == model)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the popularity-rule engagement prediction on test rows."""
    return MM.confusion_matrix(_rules(spark, folder))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the popularity-rule prediction."""
    return MM.binary_metrics(_rules(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of popularity against the engagement label on test rows."""
    return MM.roc_auc(_rules(spark, folder))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Five metrics per rule-based engagement model."""
    from filmfold.plans.learn import rule_predictions

    return MM.model_comparison(rule_predictions(Catalogue(spark, folder)))


def multilabel_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per-genre, macro and micro F1 of the first-genre rule on test rows."""
    from filmfold.plans.learn import rule_genre_predictions

    return MM.multilabel_f1(rule_genre_predictions(Catalogue(spark, folder)))


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted metrics of predicting the revenue tier by the budget tier."""
    from filmfold.plans.learn import rule_tier_predictions

    return MM.weighted_metrics(rule_tier_predictions(Catalogue(spark, folder)))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class report of predicting the revenue tier by the budget tier."""
    from filmfold.plans.learn import rule_tier_predictions

    return MM.classification_report(rule_tier_predictions(Catalogue(spark, folder)))


# ------------------------------------------------------------------ trained models


def engagement_logreg(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced L2 logistic regression of high engagement, scored on test movies."""
    return _learning(spark, folder).engagement_logreg()


def engagement_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of high engagement, scored on test movies."""
    return _learning(spark, folder).engagement_forest()


def engagement_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced linear SVM margins of high engagement on test movies."""
    return _learning(spark, folder).engagement_svm()


def svm_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Platt-scaled SVM probabilities on test movies."""
    return _learning(spark, folder).svm_probability()


def genre_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per-genre balanced logistic regressions, each thresholded on its own."""
    return _learning(spark, folder).genre_classifier()


def revenue_tier_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Five-class random forest of the revenue tier on test movies."""
    return _learning(spark, folder).revenue_tier_classifier()


def train_engagement(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Fit, save and compare the three engagement models; their test predictions."""
    learning = _learning(spark, folder, store)
    learning.save_engagement()
    return learning.engagement_predictions()


def train_genre(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Fit and save the per-genre models; actual and predicted per test movie and genre."""
    learning = _learning(spark, folder, store)
    learning.save_genre()
    return learning.genre_long()


def train_revenue_tier(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Fit and save the revenue-tier forest; label and prediction per test movie."""
    learning = _learning(spark, folder, store)
    learning.save_revenue_tier()
    return learning.revenue_tier_predictions()


def score_catalogue(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Every gold movie scored by the models that the store holds; a store without models has them trained first."""
    from filmfold.plans.score import score_catalogue as score

    return score(Catalogue(spark, folder), store or _store(spark))


# ------------------------------------------------------------------ written layers and incremental silver


def _store(spark: SparkSession):
    from filmfold.plans.layers import new_store

    return new_store(spark)


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and write the silver layer; the movies table read back."""
    from filmfold.plans import layers

    return layers.build_silver(spark, folder, _store(spark))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver and gold layers; the gold movies read back."""
    from filmfold.plans import layers

    return layers.build_gold(spark, folder, _store(spark))


def serve_catalogue(
    spark: SparkSession, folder: str, store: LayerStore | None = None, append: bool = False
) -> DataFrame:
    """Write the served documents with their answers, replacing those in the store or adding to them; all documents read back.

    A store without a gold layer gets one first.
    """
    from filmfold.plans import layers

    return layers.serve_catalogue(spark, folder, store or _store(spark), append)


def full_refresh(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Raw documents to served documents in one job; the documents read back."""
    from filmfold.plans import layers

    return layers.full_refresh(spark, folder, store or _store(spark))


def explore_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploratory tables of the gold layer; one row per table."""
    from filmfold.plans import layers

    return layers.explore_catalogue(spark, folder, _store(spark))


def upsert_silver_movies(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Merge each run's documents into stored silver state in run order; the final movies table."""
    from filmfold.plans.incremental import upsert_silver_movies as upsert

    return upsert(spark, landing.movie_files(spark, folder), store or _store(spark))


def _streamed(spark: SparkSession, folder: str, store: LayerStore | None):
    """The silver state after all that has landed; a store that lasts goes on from what earlier calls read."""
    from filmfold.streaming.landing import run_silver_stream

    store = store or _store(spark)
    return run_silver_stream(spark, folder, store, f"{store.root}/_stream")


def stream_quarantine(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Quarantine kept current from the landing table read as a stream."""
    return _streamed(spark, folder, store).quarantine()


def stream_silver_movies(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Silver movies kept current from the landing table read as a stream."""
    return _streamed(spark, folder, store).movies()


def stream_genre_counts(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Genre child-row counts kept current from the landing table read as a stream."""
    return _streamed(spark, folder, store).genre_counts()
