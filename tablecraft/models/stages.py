"""Feature preprocessing as an MLlib ``Pipeline`` stage that is saved and loaded with the pipeline.

pipeline = Pipeline(stages=[FeaturePreprocessor(inputCols=["age", "city"], keyCols=["id"]), GBTClassifier()])
pipeline.fit(train_df).save(path)
PipelineModel.load(path).transform(raw_df)
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from tablecraft.functions.columns import column, nan_to_null, quoted
from tablecraft.functions.numbers import shifted_log
from tablecraft.models.features import (
    SMOOTHING,
    FeatureEncoder,
    target_encoding_fold,
    feature_vector,
)
from tablecraft.operators.scaling import Scaler, compute_column_statistics
from tablecraft.sources import files

_LOG_COLUMN_TEMPLATE = "_log_of_{}"


class _FeaturePreprocessorParams(
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "the columns that identify a training row",
        TypeConverters.toListString,
    )
    logCols = Param(
        Params._dummy(),
        "logCols",
        "the skewed input columns",
        TypeConverters.toListString,
    )
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "the rows that the prior counts as",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(outputCol="features", logCols=[], smoothing=SMOOTHING)
        self._set(**params)


class FeaturePreprocessor(_FeaturePreprocessorParams, Estimator):
    """Estimator that converts the raw ``inputCols`` into a standardised feature vector in ``outputCol``.

    Inputs listed in ``logCols`` get a shifted log transform, and missing numeric values are imputed with the
    training mean. String columns are target-encoded on ``labelCol``, shrunk towards the global mean with a
    prior weight of ``smoothing`` rows.
    """

    def _fit(self, dataset: DataFrame) -> "PreparationModel":
        model = self._copyValues(PreparationModel())
        minima = compute_column_statistics(
            dataset, self.getOrDefault(self.logCols), ["min"]
        )
        model.minima = {name: minimum or 0.0 for name, (minimum,) in minima.items()}
        features = [
            _LOG_COLUMN_TEMPLATE.format(name) if name in minima else name
            for name in self.getInputCols()
        ]
        log_transformed_df = model.with_logs(dataset)
        fold = target_encoding_fold(self.getOrDefault(self.keyCols))
        label = column(self.getLabelCol())
        smoothing = self.getOrDefault(self.smoothing)
        model.encoder = FeatureEncoder.fit(
            log_transformed_df, features, label, fold, smoothing
        )
        model.scaler = Scaler.standard(
            model.encoder.transform(log_transformed_df, fold), model.encoder.outputs
        )
        return model


class PreparationModel(_FeaturePreprocessorParams, Model):
    """A fitted ``FeaturePreprocessor``. Rows with nulls, NaN or unseen categories still get a feature vector.

    Input with the label and key columns may be training data, so it is encoded out-of-fold to prevent
    target leakage. Other input uses encodings fitted on all training rows.
    """

    minima: dict[str, float]
    encoder: FeatureEncoder
    scaler: Scaler

    def with_logs(self, df: DataFrame) -> DataFrame:
        """Add the log-transformed columns. Values below the training minimum are clipped to it first."""
        values = {
            name: (nan_to_null(name), lit(minimum))
            for name, minimum in self.minima.items()
        }
        clipped = {
            name: (when(value < minimum, minimum).otherwise(value), minimum)
            for name, (value, minimum) in values.items()
        }
        return df.withColumns(
            {
                _LOG_COLUMN_TEMPLATE.format(name): shifted_log(*args)
                for name, args in clipped.items()
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = self.getOrDefault(self.keyCols)
        fold = (
            target_encoding_fold(keys)
            if {self.getLabelCol(), *keys} <= set(dataset.columns)
            else None
        )
        scaled_df = self.scaler.transform(
            self.encoder.transform(self.with_logs(dataset), fold)
        )
        return scaled_df.select(
            *map(quoted, dataset.columns),
            feature_vector(self.encoder.outputs, self.getOutputCol()),
        )

    def write(self) -> "_Writer":
        """Return a writer that saves the fitted state alongside the parameters."""
        return _Writer(self)

    @classmethod
    def read(cls) -> "_Reader":
        """Return a reader for models saved with ``write``."""
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.encoder.save(self.sparkSession, path)
        scaling_stats = {
            "minima": self.instance.minima,
            "scales": self.instance.scaler.scales,
        }
        files.write_json(self.sparkSession, f"{path}/scaling.json", scaling_stats)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> PreparationModel:
        model = super().load(path)
        scaling_stats = files.read_json(self.sparkSession, f"{path}/scaling.json")
        model.minima, model.scaler = scaling_stats["minima"], Scaler(
            scaling_stats["scales"]
        )
        model.encoder = FeatureEncoder.load(self.sparkSession, path)
        return model
