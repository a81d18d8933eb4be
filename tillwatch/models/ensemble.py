"""Ensemble detector that averages four outlier models and sets alert levels by score quantile."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillwatch.functions import scoring
from tillwatch.functions.clock import epoch_seconds
from tillwatch.functions.numbers import min_max_scale
from tillwatch.models.autoencoder import Autoencoder
from tillwatch.models.forest import IsolationForest
from tillwatch.models.lof import (
    CELL_ROWS,
    LocalOutlierFactor,
    approximate_factors,
    neighbour_recall,
)
from tillwatch.models.neighbours import Level, NeighbourIndex
from tillwatch.models.scaling import fit_scaling, standardize_features, training_rows
from tillwatch.models.self_join import WAVE_ROWS
from tillwatch.models.storage import (
    NotFittedError,
    load_manifest,
    load_part,
    load_scaling,
    new_version,
    save_parts,
)
from tillwatch.models.svm import OneClassSvm
from tillwatch.models.vectors import Shards, is_sampled, sampling_hash
from tillwatch.operators.features import ENSEMBLE_FEATURES
from tillwatch.operators.lookup import Lookup
from tillwatch.operators.ordered import with_row_numbers
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.tuning import threshold_quantiles
from tillwatch.session import checkpoint, trigger_cleanup, run_concurrently
from tillwatch.settings import EnsembleSettings
from tillwatch.vocabulary import MODELS, SERIES_KEY

MINUTE_KEY = (*SERIES_KEY, "minute_ts")
THRESHOLDS = ("warning_threshold", "critical_threshold")
GRADE_COLUMNS = (*MODELS, "score", *THRESHOLDS, "alert_level")

# Features retained with each prediction for explainability.
SNAPSHOT_FEATURES = (
    "denial_rate",
    "failure_rate",
    "reversal_rate",
    "total_count",
    "rolling_denied_30m",
    "auth_51_rate",
)


def _to_feature_vectors(features_with_scaling: DataFrame, unseen: bool) -> DataFrame:
    """Build a standardized feature vector for each minute, with the merchant as its group key."""
    return checkpoint(
        features_with_scaling.select(
            *MINUTE_KEY,
            *SNAPSHOT_FEATURES,
            col("merchant_id").alias("group"),
            epoch_seconds("minute_ts").alias("id"),
            standardize_features(ENSEMBLE_FEATURES, unseen).alias("features"),
        )
    )


def empty_scored_minutes(features: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the scored-minutes schema, used when there is no training data."""
    return features.filter("false").selectExpr(
        *MINUTE_KEY,
        *SNAPSHOT_FEATURES,
        *(f"double(NULL) AS {name}" for name in (*MODELS, "score", *THRESHOLDS)),
        "string(NULL) AS alert_level",
        "boolean(NULL) AS is_anomaly",
    )


class TrainingSet:
    """Standardized, checkpointed ``ensemble_features`` used to fit each model."""

    def __init__(
        self, features: DataFrame, settings: EnsembleSettings = EnsembleSettings()
    ):
        self.settings = settings
        self.scaling = fit_scaling(features, ENSEMBLE_FEATURES)
        self.size = training_rows(self.scaling)
        self.points = _to_feature_vectors(self.scaling.attach(features), unseen=False)

    def shards(self) -> Shards:
        return Shards(
            self.points,
            MINUTE_KEY,
            self.size,
            len(ENSEMBLE_FEATURES),
            self.settings.seed,
        )

    def fit_forest(self) -> IsolationForest:
        num_trees = self.settings.trees
        seed = self.settings.seed
        return IsolationForest.fit(
            self.points, MINUTE_KEY, ENSEMBLE_FEATURES, self.size, num_trees, seed
        )

    def fit_lof(self) -> tuple[LocalOutlierFactor, DataFrame]:
        return LocalOutlierFactor.fit(self.points, self.settings.neighbours)

    def fit_svm(self, shards: Shards) -> OneClassSvm:
        settings = self.settings
        return OneClassSvm.fit(
            shards, settings.contamination, settings.landmarks, settings.seed
        )

    def fit_autoencoder(self, shards: Shards) -> Autoencoder:
        return Autoencoder.fit(shards, self.settings.max_passes, self.settings.seed)

    def fit_svm_and_autoencoder(self) -> list:
        """Fit the SVM and autoencoder together, sharing one pass over the shards per step."""
        shards, settings = self.shards(), self.settings
        return shards.train(
            OneClassSvm.fitting(
                shards, settings.contamination, settings.landmarks, settings.seed
            ),
            Autoencoder.fitting(shards, settings.max_passes, settings.seed),
        )

    def _as_one_group(self) -> DataFrame:
        numbered_points = with_row_numbers(
            self.points.select(*MINUTE_KEY, "features"), "id", MINUTE_KEY
        )
        return numbered_points.withColumn("group", lit(0).cast("bigint"))

    def platform_lof(self, cell_rows: int = CELL_ROWS) -> DataFrame:
        """Compute each minute's approximate ``lof`` across all merchants."""
        pooled_points = self._as_one_group()
        settings = self.settings
        if self.size >= WAVE_ROWS:
            trigger_cleanup(pooled_points.sparkSession)
        return approximate_factors(
            pooled_points, settings.neighbours, settings.cell_visits, cell_rows
        )

    def platform_recall(self, sample_size: int = 5000) -> float:
        """Estimate the neighbour recall of ``platform_lof`` on about ``sample_size`` minutes."""
        pooled_points = self._as_one_group()
        settings = self.settings
        in_sample = is_sampled(
            sampling_hash(MINUTE_KEY, settings.seed), sample_size / max(self.size, 1)
        )
        return neighbour_recall(
            pooled_points, in_sample, settings.neighbours, settings.cell_visits
        )


@dataclass(frozen=True)
class EnsembleModels:
    """The four fitted models."""

    forest: IsolationForest
    lof: LocalOutlierFactor
    svm: OneClassSvm
    autoencoder: Autoencoder

    def raw_scores(self, points_with_lof: DataFrame) -> DataFrame:
        """Add the forest, SVM and autoencoder scores, serializing the vectors to Python only once."""
        return points_with_lof.select(
            *MINUTE_KEY,
            *SNAPSHOT_FEATURES,
            self.forest.score().alias("isolation_forest"),
            "lof",
            self.svm.score().alias("ocsvm"),
            self.autoencoder.score().alias("autoencoder"),
        )


def _blend_scores(raw_scores: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    scaled_scores = {
        model: min_max_scale(col(model), lit(low), lit(high), if_flat=0.0)
        for model, (low, high) in bounds.items()
    }
    return raw_scores.withColumns(scaled_scores).withColumn(
        "score", scoring.ensemble_score()
    )


@dataclass(frozen=True)
class EnsembleModel:
    """A fitted ensemble: scaling statistics, four models, training score bounds and alert thresholds."""

    settings: EnsembleSettings
    scaling: Lookup
    members: EnsembleModels
    bounds: dict[str, list[float]]
    thresholds: dict[str, float]
    training_rows: int
    version: str

    @classmethod
    def fit(cls, training_set: TrainingSet) -> tuple["EnsembleModel", DataFrame]:
        """Fit the ensemble and return it with the scored training data, a by-product of fitting."""
        if training_set.size == 0:
            raise NotFittedError("there are no minutes to learn from")
        spark = training_set.points.sparkSession
        (svm, autoencoder), forest, (lof, points) = run_concurrently(
            spark,
            [
                training_set.fit_svm_and_autoencoder,
                training_set.fit_forest,
                training_set.fit_lof,
            ],
        )
        members = EnsembleModels(forest, lof, svm, autoencoder)
        raw_scores = checkpoint(members.raw_scores(points))
        min_max_exprs = (
            f"array(min({model}), max({model})) AS {model}" for model in MODELS
        )
        bounds = raw_scores.selectExpr(*min_max_exprs).first().asDict()
        quantiles = threshold_quantiles(training_set.settings)
        thresholds = exact_quantiles(
            _blend_scores(raw_scores, bounds), [], "score", quantiles
        ).first()
        model = cls(
            training_set.settings,
            training_set.scaling,
            members,
            bounds,
            thresholds.asDict(),
            training_set.size,
            new_version(),
        )
        return model, model._graded(raw_scores)

    def _graded(self, raw_scores: DataFrame) -> DataFrame:
        return (
            _blend_scores(raw_scores, self.bounds)
            .withColumns({name: lit(value) for name, value in self.thresholds.items()})
            .withColumn("alert_level", scoring.alert_level("score", *THRESHOLDS))
            .withColumn("is_anomaly", expr("alert_level != 'NORMAL'"))
        )

    def judgeable(self, df: DataFrame) -> DataFrame:
        """Join scaling statistics, keeping only merchants with at least two training minutes."""
        return self.scaling.attach(df, "inner").filter("samples >= 2")

    def score(self, features: DataFrame) -> DataFrame:
        """Score new minutes that pass the ``judgeable`` filter and assign their alert levels."""
        points = _to_feature_vectors(self.judgeable(features), unseen=True)
        raw_scores = self.members.raw_scores(self.members.lof.with_scores(points))
        return self._graded(checkpoint(raw_scores))

    def save(self, path: str) -> None:
        index = self.members.lof.index
        parts = {
            "scaling": self.scaling.table,
            "forest": self.members.forest.nodes,
            "svm": self.members.svm.to_table(),
            "autoencoder": self.members.autoencoder.to_table(),
            "points": index.points,
            **{
                f"centres_{depth}": level.centres
                for depth, level in enumerate(index.levels)
            },
        }
        manifest = {
            "settings": asdict(self.settings),
            "index_levels": len(index.levels),
            "bounds": self.bounds,
            "thresholds": self.thresholds,
            "training_rows": self.training_rows,
            "version": self.version,
        }
        save_parts(index.points.sparkSession, path, parts, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EnsembleModel":
        manifest = load_manifest(spark, path)
        settings = EnsembleSettings(**manifest["settings"])
        read_part = partial(load_part, spark, path)

        def load_lof() -> LocalOutlierFactor:
            depths = range(manifest["index_levels"])
            levels = tuple(Level.of(read_part(f"centres_{depth}")) for depth in depths)
            return LocalOutlierFactor(
                NeighbourIndex(read_part("points"), levels), settings.neighbours
            )

        scaling, *members = run_concurrently(
            spark,
            [
                lambda: load_scaling(spark, path),
                lambda: IsolationForest(
                    ENSEMBLE_FEATURES, read_part("forest").toArrow()
                ),
                load_lof,
                lambda: OneClassSvm.from_table(read_part("svm").toArrow()),
                lambda: Autoencoder.from_table(read_part("autoencoder").toArrow()),
            ],
        )
        return cls(
            settings,
            scaling,
            EnsembleModels(*members),
            manifest["bounds"],
            manifest["thresholds"],
            manifest["training_rows"],
            manifest["version"],
        )
