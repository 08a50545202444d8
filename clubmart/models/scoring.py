"""Target encoding, training, persistence and scoring for the propensity models."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.operators.joins import join_lookup
from clubmart.rules import Rules
from clubmart.session import checkpoint_dataframe, resolve_work_dir
from clubmart.sources.files import Folder


def with_target_encoding(
    df: DataFrame,
    samples: DataFrame,
    key_col: str,
    label_col: str,
    known_after_days: int,
    prior_cases: int,
) -> DataFrame:
    """Add ``<key_col>_record``: the log odds of ``label_col`` in each key's earlier ``samples``.

    A sample is included from ``known_after_days`` after its ``day``, once its label is final.
    Additive smoothing with ``prior_cases`` pseudocounts per class shrinks rare keys towards even
    odds. The window runs over daily aggregates, so each partition has at most one row per day.
    """
    history_window = f"""OVER (PARTITION BY {key_col} ORDER BY unix_date(day)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND {known_after_days} PRECEDING)"""
    positives, negatives = (
        f"(coalesce(sum({name}) {history_window}, 0) + {prior_cases})"
        for name in ("wins", "losses")
    )
    encodings = (
        samples.groupBy(key_col, "day")
        .agg(
            expr(f"count_if({label_col}) AS wins"),
            expr(f"count_if(NOT {label_col}) AS losses"),
        )
        .selectExpr(
            key_col, "day", f"ln({positives} / {negatives}) AS {key_col}_record"
        )
    )
    return join_lookup(df, encodings, [key_col, "day"])


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression with a time-based train/holdout split on the ``day`` column.

    Attributes:
        name: The directory that fitted models are saved in.
        key: The columns that identify a sample.
        label: The boolean target column.
        categories: Categorical features; null is treated as its own category.
        numbers: Numeric features on a logarithmic scale.
        holdout_months: Scoring starts this many months before the month of the run date.
        pending_months: Scoring ends this many months before the month of the run date, since
            later labels are not yet final.
        gap_months: Training ends this many months before scoring starts, so that the holdout
            period does not leak into training labels.
    """

    name: str
    key: Sequence[str]
    label: str
    categories: Sequence[str]
    numbers: Sequence[str]
    holdout_months: int
    pending_months: int = 0
    gap_months: int = 0

    def fit(self, samples: DataFrame) -> PipelineModel:
        """Fit the pipeline on all ``samples``.

        Samples with the same encoded features and label are aggregated into one weighted row, so
        the cost per iteration is independent of history size. One featureless sample per class
        keeps the fit defined when the training data is empty or has only one class.
        """
        prior = samples.sparkSession.sql(
            "SELECT explode(array(0D, 1D)) AS outcome, 1L AS weight"
        )
        weighted_samples = (
            self._encoded(samples)
            .groupBy(*self._inputs, expr(f"double({self.label}) AS outcome"))
            .agg(expr("count(*) AS weight"))
            .unionByName(prior, allowMissingColumns=True)
        )
        hasher = FeatureHasher(
            inputCols=self._inputs, outputCol="features", numFeatures=1 << 12
        )
        regression = LogisticRegression(
            labelCol="outcome", weightCol="weight", regParam=0.01, tol=1e-4
        )
        return Pipeline(stages=[hasher, regression]).fit(
            checkpoint_dataframe(weighted_samples)
        )

    def score(self, model: PipelineModel, samples: DataFrame) -> DataFrame:
        """Return each sample's key, label and predicted ``probability`` of the positive class."""
        probability = vector_to_array("probability")[1].alias("probability")
        return model.transform(self._encoded(samples)).select(
            *self.key, self.label, probability
        )

    def save(self, spark: SparkSession, model: PipelineModel, work_dir: str) -> None:
        """Save ``model`` to ``<work_dir>/<name>/<version>``, retaining all earlier versions."""
        folder = Folder(spark, f"{work_dir}/{self.name}")
        staging_name = f"draft-{uuid.uuid4().hex}"
        model.save(folder.locate(staging_name))
        folder.move(staging_name, str(folder.last_number("{}") + 1))

    def load(self, spark: SparkSession, work_dir: str) -> PipelineModel:
        """Load the latest saved model version."""
        folder = Folder(spark, f"{work_dir}/{self.name}")
        return PipelineModel.load(folder.locate(str(folder.last_number("{}"))))

    def fit_and_score(
        self, samples: DataFrame, rules: Rules, work_dir: str | None
    ) -> DataFrame:
        """Fit on the training period, save the model and score the holdout period."""
        spark = samples.sparkSession
        train_end, holdout_start, holdout_end = (
            literal(rules.months_ago(months))
            for months in (
                self.holdout_months + self.gap_months,
                self.holdout_months,
                self.pending_months,
            )
        )
        columns = (*self.key, self.label, "day", *self.categories, *self.numbers)
        samples = checkpoint_dataframe(
            samples.select(*columns).filter(f"day < {holdout_end}")
        )
        model = self.fit(samples.filter(f"day < {train_end}"))
        self.save(spark, model, resolve_work_dir(spark, work_dir))
        return self.score(model, samples.filter(f"day >= {holdout_start}"))

    @property
    def _inputs(self) -> list[str]:
        return [f"x_{name}" for name in (*self.categories, *self.numbers)]

    def _encoded(self, samples: DataFrame) -> DataFrame:
        return samples.selectExpr(
            "*",
            *(
                f"coalesce(string({name}), 'none') AS x_{name}"
                for name in self.categories
            ),
            *(f"rint({name} * 10) / 10 AS x_{name}" for name in self.numbers),
        )
