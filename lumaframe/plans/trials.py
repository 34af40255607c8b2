"""Trial versions of the training jobs: smoke tests that validate the setup within a minute.

A trial uses the same batches and update rule as the full job. Only layer widths, dropout, learning
rate and run length differ. Additional keyword arguments are forwarded to the job.
"""

from pyspark.sql import DataFrame, SparkSession

from lumaframe.plans import training
from lumaframe.sources.inputs import Source
from lumaframe.training import recipes


def train_convnet_and_predict(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.CONVNET_TRIAL
    return training.train_convnet_and_predict(spark, source, recipe=recipe, **options)


def train_convnet_full_width(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.CONVNET_FULL_WIDTH_TRIAL
    return training.train_convnet_full_width(spark, source, recipe=recipe, **options)


def train_convnet_sharded(spark: SparkSession, source: Source, **options) -> DataFrame:
    recipe = recipes.CONVNET_SHARDED_TRIAL
    return training.train_convnet_sharded(spark, source, recipe=recipe, **options)


def preprocess_train_and_predict(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.CONVNET_TRIAL
    return training.preprocess_train_and_predict(
        spark, source, recipe=recipe, **options
    )


def train_from_array_files(spark: SparkSession, source: Source, **options) -> DataFrame:
    recipe = recipes.CONVNET_TRIAL
    return training.train_from_array_files(spark, source, recipe=recipe, **options)


def train_allconv_resumable(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.ALLCONV_ELU_TRIAL
    return training.train_allconv_resumable(spark, source, recipe=recipe, **options)


def train_allconv_from_files(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.ALLCONV_RELU_TRIAL
    return training.train_allconv_from_files(spark, source, recipe=recipe, **options)


def train_relu6_towers_and_predict(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.ALLCONV_RELU6_TRIAL
    return training.train_relu6_towers_and_predict(
        spark, source, recipe=recipe, **options
    )


def train_fractional_pool_net(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.FRACTIONAL_NET_TRIAL
    return training.train_fractional_pool_net(spark, source, recipe=recipe, **options)


def train_batchnorm_net(spark: SparkSession, source: Source, **options) -> DataFrame:
    recipe = recipes.BATCHNORM_NET_TRIAL
    return training.train_batchnorm_net(spark, source, recipe=recipe, **options)


def train_sigmoid_net(spark: SparkSession, source: Source, **options) -> DataFrame:
    recipe = recipes.SIGMOID_NET_TRIAL
    return training.train_sigmoid_net(spark, source, recipe=recipe, **options)


def train_epochs_with_report(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.LENET_TRIAL
    return training.train_epochs_with_report(spark, source, recipe=recipe, **options)


def train_small_convnet(spark: SparkSession, source: Source, **options) -> DataFrame:
    recipe = recipes.SMALL_NET_TRIAL
    return training.train_small_convnet(spark, source, recipe=recipe, **options)


def train_small_normalized_net(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.SMALL_NORMALIZED_NET_TRIAL
    return training.train_small_normalized_net(spark, source, recipe=recipe, **options)


def train_wide_net_with_validation(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    recipe = recipes.WIDE_NET_TRIAL
    return training.train_wide_net_with_validation(
        spark, source, recipe=recipe, **options
    )
