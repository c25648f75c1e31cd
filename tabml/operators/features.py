"""Encoders and feature assembly.

Categorical text is coded with ``StringIndexer`` (most frequent value 0, equal
counts by text), feature columns are packed into dense vectors without column
metadata, and ``VectorIndexer`` later decides which vector slots are
categorical.  Fitted state lives in ``pyspark.ml`` stages, so every chain can
be saved and loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from tabml.functions.numeric import vectorize
from tabml.operators.pairs import (
    CATEGORICAL,
    FLAGS,
    NUMERIC_SLOTS,
    pair_match_flags,
    rich_numeric_columns,
)
from tabml.operators.records import INCIDENT_LABEL, incident_features

# Incident feature slots of the prepared table, in order.  All are nominal
# except the two coordinates.
INCIDENT_SLOTS = [("districtNum", True), ("dayOfWeekNum", True), ("xCoord", False),
                  ("yCoord", False), ("dayOfMonth", True), ("month", True), ("hr", True),
                  ("quarter", True), ("weekend", True)]


class FeatureCombiner(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pack named numeric columns, in order, into one dense vector beside the label.

    ``nominal`` declares each slot nominal (True) or numeric (False); a spec
    given as names only declares every slot nominal.  The declaration is
    readable through :meth:`feature_spec` and is not attached to the vector, so
    ``VectorIndexer`` decides from the values which slots are categorical.  When
    a named column is missing the input is returned unchanged.
    """

    inputCols = Param(Params._dummy(), "inputCols", "feature columns, in slot order",
                      typeConverter=TypeConverters.toListString)
    nominal = Param(Params._dummy(), "nominal", "per slot: nominal (True) or numeric",
                    typeConverter=TypeConverters.toList)
    labelCol = Param(Params._dummy(), "labelCol", "label column",
                     typeConverter=TypeConverters.toString)
    keepCols = Param(Params._dummy(), "keepCols", "columns carried through unchanged",
                     typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, nominal=None, labelCol="label", keepCols=None,
                 outputCol="features"):
        super().__init__()
        self._setDefault(labelCol="label", keepCols=[], outputCol="features", nominal=[])
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def feature_spec(self) -> list[tuple[str, bool]]:
        names = self.getOrDefault(self.inputCols)
        flags = self.getOrDefault(self.nominal) or [True] * len(names)
        return list(zip(names, flags))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getOrDefault(self.inputCols)
        label = self.getOrDefault(self.labelCol)
        keep = self.getOrDefault(self.keepCols)
        needed = [*names, label, *keep]
        if any(c not in dataset.columns for c in needed):
            return dataset
        return dataset.select(*keep, label, vectorize(names).alias(self.getOutputCol()))


class IncidentExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw export lines to the time and place features of every labeled report, as a stage, so
    that a saved chain can start from the lines themselves."""

    labelName = Param(Params._dummy(), "labelName", "header name of the label field",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, labelName=INCIDENT_LABEL):
        super().__init__()
        self._setDefault(labelName=INCIDENT_LABEL)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return incident_features(dataset, self.getOrDefault(self.labelName))


def incident_chain(from_lines: bool = False, unseen: str = "error") -> Pipeline:
    """District coding, weekday coding, then the 9-slot combiner, as one chain; ``from_lines``
    puts the extraction of the features from raw lines before them.  Values not seen while
    fitting fail the job, or share one more code if ``unseen`` is ``keep``."""
    indexer = StringIndexer(inputCols=["district", "dayOfWeek"],
                            outputCols=["districtNum", "dayOfWeekNum"],
                            stringOrderType="frequencyDesc", handleInvalid=unseen)
    combiner = FeatureCombiner(inputCols=[n for n, _ in INCIDENT_SLOTS],
                               nominal=[k for _, k in INCIDENT_SLOTS],
                               labelCol="label", keepCols=["file", "line_no"],
                               outputCol="features")
    return Pipeline(stages=[*([IncidentExtractor()] if from_lines else []), indexer, combiner])


def fit_incident_chain(features: DataFrame) -> PipelineModel:
    """Fit the incident chain on an ``incident_features`` table."""
    return incident_chain().fit(features)


def index_columns(df: DataFrame, columns: Sequence[str], suffix: str = "Indexed") -> StringIndexerModel:
    """One multi-column ``StringIndexer`` (frequency order, ties by text) fitted on ``df``."""
    return StringIndexer(inputCols=list(columns), outputCols=[c + suffix for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep").fit(df)


def vocabulary_table(spark: SparkSession, model: StringIndexerModel,
                     columns: Sequence[str]) -> DataFrame:
    """``column, value, index`` for every code of a fitted multi-column indexer.

    Vocabularies are the distinct values of categorical columns, bounded by
    the lookup tables, so they are read from the model itself.
    """
    rows = [(c, v, float(i)) for c, labels in zip(columns, model.labelsArray)
            for i, v in enumerate(labels)]
    schema = StructType([StructField("column", StringType(), False),
                         StructField("value", StringType(), True),
                         StructField("index", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def label_indexer(df: DataFrame, label_col: str = "label",
                  output_col: str = "indexedLabel") -> StringIndexerModel:
    """Code labels by frequency over all rows (holdout rows included)."""
    return StringIndexer(inputCol=label_col, outputCol=output_col,
                         stringOrderType="frequencyDesc").fit(df)


def label_decoder(model: StringIndexerModel, input_col: str = "prediction",
                  output_col: str = "predictedLabel") -> IndexToString:
    """Map a label code back to its label text."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=model.labels)


def vector_indexer(df: DataFrame, features_col: str = "features",
                   output_col: str = "indexedFeatures", max_categories: int = 100):
    """Slots with at most ``max_categories`` distinct values become categorical."""
    return VectorIndexer(inputCol=features_col, outputCol=output_col,
                         maxCategories=max_categories).fit(df)


def category_map_table(spark: SparkSession, model, num_slots: int) -> DataFrame:
    """``slot, categorical, value, code`` from a fitted ``VectorIndexerModel``."""
    maps = model.categoryMaps
    rows = []
    for slot in range(num_slots):
        if slot in maps:
            rows.extend((slot, True, float(v), float(c)) for v, c in maps[slot].items())
        else:
            rows.append((slot, False, None, None))
    schema = StructType([StructField("slot", IntegerType(), False),
                         StructField("categorical", BooleanType(), False),
                         StructField("value", DoubleType(), True),
                         StructField("code", DoubleType(), True)])
    return spark.createDataFrame(rows, schema)


def as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by the array of its values."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def vector_text(col: str = "features"):
    """A vector as ``[a,b,...]`` text, for delimited outputs."""
    return F.concat(F.lit("["), F.array_join(
        F.transform(vector_to_array(F.col(col)), lambda x: x.cast("string")), ","), F.lit("]"))


def basic_vocabulary(tables: Sequence[DataFrame]) -> StringIndexerModel:
    """Codes for the eight categorical pair columns, fitted over the bag union of
    ``tables`` (training and scoring rows together, so both get the same codes)."""
    union = None
    for t in tables:
        part = t.select(*[F.col(c).cast("string").alias(c) for c in CATEGORICAL])
        union = part if union is None else union.unionByName(part)
    return index_columns(union, CATEGORICAL)


def basic_pair_vectors(master: DataFrame, vocabulary: StringIndexerModel,
                       keep: Sequence[str] = ("itemID_1", "itemID_2"),
                       label: str | None = "isDuplicate") -> DataFrame:
    """``keep..., label, features``: the 8 category codes in slot order; ``label`` is
    the ``label`` column as it is (the forest codes it by frequency)."""
    cast = master.withColumns({c: F.col(c).cast("string") for c in CATEGORICAL})
    coded = vocabulary.transform(cast)
    label_cols = [F.col(label).alias("label")] if label else []
    return coded.select(*keep, *label_cols,
                        vectorize([c + "Indexed" for c in CATEGORICAL]).alias("features"))


FLAG_TEXT = [f + "Text" for f in FLAGS]


def _rich_columns(master: DataFrame) -> DataFrame:
    df = rich_numeric_columns(pair_match_flags(master))
    df = df.withColumns({c: F.col(c).cast("string") for c in CATEGORICAL})
    return df.withColumns({t: F.col(f).cast("string") for f, t in zip(FLAGS, FLAG_TEXT)})


def rich_vocabulary(tables: Sequence[DataFrame]) -> StringIndexerModel:
    """Codes for the categorical columns and match flags of all ``tables`` together."""
    union = reduce(DataFrame.unionByName, [_rich_columns(t).select(*CATEGORICAL, *FLAG_TEXT) for t in tables])
    return index_columns(union, CATEGORICAL + FLAG_TEXT)


def rich_pair_vectors(master: DataFrame, vocabulary: StringIndexerModel | None = None,
                      keep: Sequence[str] = ("itemID_1", "itemID_2"), label: str | None = "isDuplicate",
                      measures: Sequence[str] = ()) -> DataFrame:
    """``keep..., label, features``: 8 category codes, 4 flag codes, 10 numeric slots and the
    columns ``measures`` (null as 0.0); codes are fitted on ``master`` itself unless a
    ``vocabulary`` is given."""
    df = _rich_columns(master).withColumns({m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in measures})
    coded = (vocabulary or index_columns(df, CATEGORICAL + FLAG_TEXT)).transform(df)
    slots = [c + "Indexed" for c in CATEGORICAL + FLAG_TEXT] + NUMERIC_SLOTS + list(measures)
    return coded.select(*keep, *([F.col(label).alias("label")] if label else []), vectorize(slots).alias("features"))
