"""Winner-prediction jobs: features, holdout split, naive Bayes (model, predictions,
confusion, accuracy), random forest, neural network, draft model, strength fit, clusters."""

from __future__ import annotations

import logging
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.functions.baskets import pairs
from pickwise.operators import lineups as L
from pickwise.operators import models as MD
from pickwise.operators import strengths as ST
from pickwise.operators.mining import min_count
from pickwise.operators.ordinal import with_ordinal
from pickwise.sources import exports as X
from pickwise.sources.tables import COUNTERS, FIRST_OBJECTIVES, SIDES, read_games, read_table

TRAIN_ROWS = 40_000
LOG = logging.getLogger("pickwise")


def game_features(spark: SparkSession, folder: str) -> DataFrame:
    return MD.features(read_games(spark, folder))


def numbered_features(games: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Usable rows with their features, ordinal by (gameId, ingested_at) and split."""
    feats = MD.features(games)
    numbered = with_ordinal(feats, ["gameId", "ingested_at"])
    return numbered.withColumn("split", MD.split_of(F.col("ordinal"), train_rows))


def holdout_assignment(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS) -> DataFrame:
    return numbered_features(read_games(spark, folder), train_rows).select(
        "ordinal", "gameId", "ingested_at", "split")


def _nb(spark: SparkSession, folder: str, train_rows: int):
    data = MD.as_vectors(numbered_features(read_games(spark, folder), train_rows))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    return MD.fit_naive_bayes(train), test


def training_rows(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """The first usable rows of the feed by match and delivery, with their features."""
    return MD.as_vectors(MD.features(read_games(spark, folder)).orderBy("gameId", "ingested_at").limit(train_rows))


def fit_and_keep(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS,
                 model_path: str | None = None) -> tuple[MD.NaiveBayesFit, str]:
    """Fit naive Bayes on the first ``train_rows`` usable rows and save it at ``model_path``, or
    in a fresh folder below the checkpoint root; later jobs score with the saved model."""
    rows = training_rows(spark, folder, train_rows).persist()
    fit = MD.fit_naive_bayes(rows)
    rows.unpersist()
    path = model_path or scratch_path(spark, "winner-model")
    fit.model.write().overwrite().save(path)
    return fit, path


def naive_bayes_model(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS,
                      model_path: str | None = None) -> DataFrame:
    """One row per class: training rows, log prior and the 11 log likelihoods. The model is kept."""
    fit, _ = fit_and_keep(spark, folder, train_rows, model_path)
    pi = fit.model.pi.toArray().tolist()
    theta = fit.model.theta.toArray().tolist()
    rows = [(float(c), int(fit.counts[float(c)]), float(pi[c]), [float(t) for t in theta[c]])
            for c in (0, 1)]
    return spark.createDataFrame(rows, "label double, n_rows bigint, log_prior double, log_theta array<double>")


def export_features(spark: SparkSession, folder: str) -> DataFrame:
    """Line, match, label and features of every complete match in the daily exports, whatever its winner."""
    valid = X.classify_lines(read_table(spark, folder, "game_lines")).where(F.col("kind") == "valid")
    matches = X.typed_matches(X.with_values(valid), "line_id")
    return MD.as_vectors(MD.complete(matches).select(
        "line_id", "gameId",
        F.when(F.col("winner").isin(1, 2), (F.col("winner") - 1).cast("double")).alias("label"),
        F.array(*MD.raw_features()).alias("features")))


def export_winner_predictions(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS,
                              model_path: str | None = None) -> DataFrame:
    """Predict the winner of every complete match in the daily exports with a kept model.

    Without ``model_path`` the model is fitted on the stored matches and saved first.
    """
    from pyspark.ml.classification import NaiveBayesModel

    path = model_path or fit_and_keep(spark, folder, train_rows)[1]
    return MD.scored(NaiveBayesModel.load(path), export_features(spark, folder)).select(
        "line_id", "gameId", "label", "prob_0", "prob_1", "prediction")


def naive_bayes_predictions(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS) -> DataFrame:
    fit, test = _nb(spark, folder, train_rows)
    return MD.scored(fit.model, test).select("ordinal", "gameId", "label", "prob_0", "prob_1", "prediction")


def naive_bayes_confusion(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS) -> DataFrame:
    fit, test = _nb(spark, folder, train_rows)
    counts = MD.scored(fit.model, test).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    cells = spark.createDataFrame([(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)], "label double, prediction double")
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def winner_holdout_accuracy(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """The whole prediction job: train and test counts, correct predictions and accuracy.

    Usable rows need a winner of 1 or 2, the six first objectives and the ten counters. The
    number of rows left out is written as a warning to the ``pickwise`` log.
    """
    data = MD.as_vectors(numbered_features(read_games(spark, folder), train_rows))
    fit = MD.fit_naive_bayes(data.where(F.col("split") == "train"))
    result = MD.accuracy(MD.scored(fit.model, data.where(F.col("split") == "test"))).first()
    n_train = int(sum(fit.counts.values()))
    stored = read_table(spark, folder, "games").count()  # from the files' footers
    LOG.warning("winner model: %d of %d rows left out as unusable", stored - n_train - result["test_rows"], stored)
    return spark.createDataFrame([(n_train, *result)], "train_rows bigint, test_rows bigint, correct bigint, accuracy double")


def winner_random_forest(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS,
                         trees: int = 60, depth: int = 8, seed: int = 7) -> DataFrame:
    from pyspark.ml.classification import RandomForestClassifier

    data = MD.as_vectors(numbered_features(read_games(spark, folder), train_rows))
    rf = RandomForestClassifier(featuresCol="fvec", labelCol="label", numTrees=trees,
                                maxDepth=depth, seed=seed)
    model = rf.fit(data.where(F.col("split") == "train"))
    return model.transform(data.where(F.col("split") == "test")).select(
        "ordinal", "gameId", "label", "prediction")


def winner_neural_network(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS,
                          hidden: tuple[int, ...] = (16, 8), seed: int = 7) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler

    data = MD.as_vectors(numbered_features(read_games(spark, folder), train_rows))
    scaler = StandardScaler(inputCol="fvec", outputCol="scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label",
                                         layers=[len(MD.FEATURE_NAMES), *hidden, 2],
                                         maxIter=200, seed=seed)
    model = Pipeline(stages=[scaler, mlp]).fit(data.where(F.col("split") == "train"))
    return model.transform(data.where(F.col("split") == "test")).select(
        "ordinal", "gameId", "label", "prediction")


def _draft_tokens(games: DataFrame) -> DataFrame:
    """Per decided row: label and side-tagged champion tokens ('1:<id>', '2:<id>')."""
    tok = [_tagged(MD.side_ids(s), f"{s}:") for s in (1, 2)]
    return games.where(F.col("winner").isin(1, 2)).select(
        "gameId", "ingested_at", (F.col("winner") - 1).cast("double").alias("label"),
        F.concat(*tok).alias("tokens"))


def _tagged(ids, prefix: str):
    return F.transform(ids, lambda x: F.concat(F.lit(prefix), x.cast("string")))


def draft_winner_model(spark: SparkSession, folder: str, train_rows: int = TRAIN_ROWS,
                       reg: float = 0.01) -> DataFrame:
    """Winner chance from the ten picks alone: side-tagged champion indicators fed to a
    logistic regression; ``prob_side1`` is the chance side 1 wins."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    rows = with_ordinal(_draft_tokens(read_games(spark, folder)), ["gameId", "ingested_at"])
    train = rows.where(F.col("ordinal") < train_rows)
    test = rows.where(F.col("ordinal") >= train_rows)
    pipe = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="x", binary=True),
        LogisticRegression(featuresCol="x", labelCol="label", regParam=reg),
    ])
    model = pipe.fit(train)
    return model.transform(test).select(
        "ordinal", "gameId", "label", vector_prob(0).alias("prob_side1"))


def vector_prob(index: int):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array("probability")[index]


def _fit_strengths(spark: SparkSession, folder: str, l2: float):
    """The decided rows (``won, s1, s2``), the sorted ids of their champions, and what ``fit_strengths`` finds."""
    games = read_games(spark, folder).where(F.col("winner").isin(1, 2))
    rows = games.select((F.col("winner") == 1).cast("double").alias("won"), *(L.side_lineup(s).alias(f"s{s}") for s in SIDES)).persist()
    known = np.array(sorted(r["id"] for r in rows.select(F.explode(F.concat("s1", "s2")).alias("id")).distinct().collect()), np.int64)
    return rows, known, *ST.fit_strengths(rows, known, l2)


def champion_strength_fit(spark: SparkSession, folder: str, l2: float = 0.5) -> DataFrame:
    """One strength per champion from an L2-regularized logistic model of side-1 wins, and the
    intercept in a row without a champion."""
    rows, known, strengths, intercept, faced = _fit_strengths(spark, folder, l2)
    rows.unpersist()
    out = [*zip(known[faced].tolist(), strengths[faced].tolist()), (None, float(intercept))]
    return spark.createDataFrame(out, "champion_id int, strength double")


def pair_excess_wins(spark: SparkSession, folder: str, min_support: float = 0.001, l2: float = 0.5) -> DataFrame:
    """Teammate pairs beside the win rate that the strengths of all ten champions lead to expect.

    ``excess_z`` is the distance in standard errors: high for pairs that win through each other,
    not through strong members or weak opponents.
    """
    rows, known, strengths, intercept, _ = _fit_strengths(spark, folder, l2)
    least = min_count(2 * rows.count(), min_support)
    chance = F.col("chance")
    sides = [F.struct(F.col("s1").alias("items"), (F.col("won") == 1).alias("won"), chance.alias("chance")),
             F.struct(F.col("s2").alias("items"), (F.col("won") == 0).alias("won"), (1 - chance).alias("chance"))]
    counts = (
        rows.withColumn("chance", ST.side1_chance(known, strengths, intercept, "s1", "s2")).select(F.inline(F.array(*sides)))
        .select(F.explode(pairs("items")).alias("p"), "won", "chance")
        .groupBy("p.item_a", "p.item_b")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"), F.avg("chance").alias("expected_rate"))
        .where(F.col("games") >= least)
    )
    expected = F.col("expected_rate")
    error = F.sqrt(expected * (1 - expected) / F.col("games"))
    return counts.withColumn("win_rate", F.col("wins") / F.col("games")).select(
        "item_a", "item_b", "games", "wins", "win_rate", "expected_rate",
        ((F.col("win_rate") - expected) / error).alias("excess_z"))


def winner_cross_validation(spark: SparkSession, folder: str, k: int = 10, smoothing: float = 0.5) -> DataFrame:
    """Accuracy of the naive Bayes winner model on each of ``k`` folds, fitted on the other folds.

    The model needs only row counts and feature sums by class. One pass takes them per fold, and
    the totals less a fold's own are the training set for that fold, so nothing is fitted k times.
    All deliveries of a match share a fold.
    """
    rows = game_features(spark, folder).withColumn("fold", F.pmod("gameId", F.lit(k)).cast("int"))
    width = len(MD.FEATURE_NAMES)
    sums = rows.groupBy("fold", "label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("features")[j]) for j in range(width)]).alias("sums")).collect()
    models = [(fold, *MD.naive_bayes_parameters([r for r in sums if r["fold"] != fold], smoothing))
              for fold in sorted({r["fold"] for r in sums})]
    table = spark.createDataFrame(models, "fold int, train_rows long, prior array<double>, theta array<array<double>>")
    score = lambda c: F.col("prior")[c] + sum(F.col("features")[j] * F.col("theta")[c][j] for j in range(width))
    right = (score(1) > score(0)).cast("double") == F.col("label")
    return (
        rows.join(F.broadcast(table), "fold")  # one row per fold
        .groupBy("fold", "train_rows").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(right).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("test_rows"))
    )


def _clustered(spark: SparkSession, folder: str, k: int, seed: int) -> DataFrame:
    """Every line-up with an id, its cluster and its outcome, written as a table.

    Different line-ups are described by their champions and the roles these play (the primary one
    counts double), and k-means groups them; equal line-ups share the cluster of their description.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizer

    lineups = L.team_lineups(read_games(spark, folder)).where(F.size("items") > 0)
    roles = read_table(spark, folder, "champions").groupBy("champion_id").agg(F.first("roles").alias("roles"))
    known = F.array_compact(F.coalesce("roles", F.array().cast("array<string>")))
    tokens = F.concat(known, F.slice(known, 1, 1), F.array(F.concat(F.lit("champion "), F.col("id").cast("string"))))
    different = (
        lineups.select("items").distinct().withColumn("id", F.explode("items"))
        .join(roles, F.col("id") == F.col("champion_id"), "left")
        .groupBy("items").agg(F.array_sort(F.flatten(F.collect_list(tokens))).alias("tokens"))
    ).persist()
    model = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="counts"),
        KMeans(featuresCol="counts", predictionCol="cluster", k=k, seed=seed),
    ]).fit(different)
    path = scratch_path(spark, "lineup-clusters")
    lineups.join(model.transform(different).select("items", "cluster"), "items").write.parquet(path)
    different.unpersist()
    return spark.read.parquet(path)


def lineup_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Composition archetypes: each line-up's cluster by the champions and roles it combines."""
    return _clustered(spark, folder, k, seed).select("gameId", "ingested_at", "side", "items", "cluster")


def lineup_cluster_profiles(spark: SparkSession, folder: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Size, win rate, five most common champions and roles by frequency of each line-up cluster."""
    rows = _clustered(spark, folder, k, seed)
    profile = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("lineups"), F.count("won").alias("games"), F.count_if("won").alias("wins"))
    champions = rows.select("cluster", F.explode("items").alias("id")).groupBy("cluster", "id").agg(F.count(F.lit(1)).alias("n"))
    roles = read_table(spark, folder, "champions").groupBy("champion_id").agg(F.first("roles").alias("roles"))
    role_counts = (
        champions.join(roles, F.col("id") == F.col("champion_id"))
        .select("cluster", "n", F.explode(F.array_distinct(F.array_compact("roles"))).alias("role"))
        .groupBy("cluster", "role").agg(F.sum("n").alias("n"))
    )
    ranked = lambda value: F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), value))), lambda x: x[value])
    none = F.array().cast("array<string>")
    return (
        profile.join(champions.groupBy("cluster").agg(F.slice(ranked("id"), 1, 5).alias("top_champions")), "cluster")
        .join(role_counts.groupBy("cluster").agg(ranked("role").alias("top_roles")), "cluster", "left")
        .select("cluster", "lineups", "games", "wins", F.try_divide("wins", "games").alias("win_rate"),
                "top_champions", F.coalesce("top_roles", none).alias("top_roles"))
    )


def objective_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information of every two winner-model features given the winner, in nats.

    Naive Bayes assumes 0. Equal rows are counted first, then the values of each pair of features in
    these counts; all else runs on the counts of pairs.
    """
    names = FIRST_OBJECTIVES + COUNTERS
    both = [
        F.struct(F.lit(names[i]).alias("feature_a"), F.lit(names[j]).alias("feature_b"),
                 F.col(names[i]).alias("x"), F.col(names[j]).alias("y"))
        for i, j in combinations(range(len(names)), 2)
    ]
    pair = ["feature_a", "feature_b"]
    alike = game_features(spark, folder).select("label", *(F.col("features")[i].alias(x) for i, x in enumerate(names))) \
        .groupBy("label", *names).agg(F.count(F.lit(1)).alias("rows"))
    cells = alike.select("label", "rows", F.inline(F.array(*both))) \
        .groupBy(*pair, "label", "x", "y").agg(F.sum("rows").cast("double").alias("n"))
    rows = lambda *keys: F.sum("n").over(Window.partitionBy(*pair, *keys))
    term = F.col("n") / rows() * F.log(F.col("n") * rows("label") / (rows("label", "x") * rows("label", "y")))
    return cells.select(*pair, term.alias("term")).groupBy(*pair).agg(F.sum("term").alias("dependence"))
