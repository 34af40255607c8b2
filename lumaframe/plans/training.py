"""Jobs that train a network and return its predictions.

Each job runs its full recipe by default, which takes hours or days; see ``trials`` for smoke
tests. ``output`` is the run folder. A job resumes from a checkpoint there if its settings and
training rows match, and rejects any other checkpoint. Periodic actions, such as logging and
checkpointing, also run on the final step.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    md5,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lumaframe.functions.arrays import all_finite, is_finite, is_vector
from lumaframe.functions.pixels import to_channel_last
from lumaframe.functions.random import KeyedRandom
from lumaframe.functions.text import parse_label
from lumaframe.location import Location
from lumaframe.operators import lists, logs
from lumaframe.operators.grouping import compute_fingerprint
from lumaframe.operators.images import is_trainable, filter_valid_records
from lumaframe.operators.ordering import with_row_number
from lumaframe.operators.splits import (
    is_after_batch_fraction,
    assign_batches,
    exact_sample,
    role,
)
from lumaframe.plans.common import (
    materialize_labelled_lines,
    split_train_lines_by_position,
)
from lumaframe.plans.preprocessing import preprocess_and_whiten
from lumaframe.runtime import Output, materialize, resolve_output_folder, spread
from lumaframe.schema import IMAGE_SHAPE, LINE_KEY
from lumaframe.sources import npy_source
from lumaframe.sources.inputs import (
    Inputs,
    Source,
    read_prepared_records,
    read_table,
    select_shard_files,
    read_shard_images,
)
from lumaframe.sources.tables import read_completed_splits, overwrite_table
from lumaframe.sources.text import log, write_report, write_lines
from lumaframe.training import recipes
from lumaframe.training.recipes import Recipe
from lumaframe.training.run import PREDICTION_FILE, TrainingRun
from lumaframe.training.run_folder import RunFolder

RECORD_KEY = ["record_id"]
_RECORD_OUTPUT_COLUMNS = ["record_id", "split", "label", "role", "prediction"]
_TRAIN_RECORD_COLUMNS = ["record_id", "label", "role", "prediction"]
_TRAIN_LINE_COLUMNS = [*LINE_KEY, "label", "role", "prediction"]


def train_convnet_and_predict(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.CONVNET,
    log_every: int = 100,
    predict_every: int = 5_000,
) -> DataFrame:
    """Train the main network with shift and flip augmentation, and score all records."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    examples = _with_holdout(records, RECORD_KEY, recipe.seed, stratified=True)
    run = TrainingRun(
        examples, RECORD_KEY, recipe, resolve_output_folder(spark, output, "convnet")
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_holdout_accuracy()
            run.log_loss(progress, logs.TRAINING_LOSS_LINE_FORMAT)
        if progress.due(predict_every):
            run.write_test_predictions()
            run.save()
    run.write_test_predictions()
    return run.predictions().select(_RECORD_OUTPUT_COLUMNS)


def train_convnet_full_width(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.CONVNET,
    log_every: int = 100,
    predict_every: int = 5_000,
) -> DataFrame:
    """Train the main network and return its per-step history of record IDs, loss and accuracy.

    Steps are zero-based here. The holdout is evaluated after steps divisible by ``log_every``.
    """
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    examples = _with_holdout(records, RECORD_KEY, recipe.seed, stratified=True)
    folder = resolve_output_folder(spark, output, "convnet-history")
    run = TrainingRun(examples, RECORD_KEY, recipe, folder, score_fit_rows=False)
    history = run.notes.setdefault("history", [])
    for progress in run.steps():
        log.info(run.speed_line(progress))
        step, accuracy_pct = progress.step - 1, None
        if step % log_every == 0 or progress.is_last:
            accuracy_pct = run.log_holdout_accuracy()
            run.log_loss(progress, logs.TRAINING_LOSS_LINE_FORMAT)
        history.append([step, recipe.network.size, progress.loss, accuracy_pct])
        if progress.due(predict_every):
            run.write_test_predictions()
            run.save()
    run.write_test_predictions()

    records_by_step = run.schedule.between(0, run.step).groupBy(
        col("step").cast("int").alias("step")
    )
    history_schema = "step int, parameters bigint, loss double, holdout_accuracy double"
    batches = records_by_step.agg(
        sort_array(collect_list("record_id")).alias("record_ids")
    )
    return batches.join(spark.createDataFrame(history, history_schema), "step")


def train_convnet_sharded(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.CONVNET_SHARDED,
    log_every: int = 100,
    predict_every: int = 5_000,
) -> DataFrame:
    """Train the main network on batches of 500, averaging gradients over four shards per step."""
    if recipe.batch_size % recipe.towers:
        raise ValueError(
            f"{recipe.batch_size} images don't form {recipe.towers} equal shards"
        )
    return train_convnet_and_predict(
        spark, source, output, recipe, log_every, predict_every
    )


def preprocess_train_and_predict(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.CONVNET,
    log_every: int = 100,
    save_every: int = 5_000,
) -> DataFrame:
    """Whiten the PNG files in the manifests, train the main network and score the test manifest.

    Test lines without a valid image keep their position and get a null prediction.
    """
    folder = resolve_output_folder(spark, output, "end-to-end")
    tensors = _load_or_build_tensors(spark, source, folder)
    labels = lists.parse_label_lines(read_table(spark, source, "label_lines"))
    pixels = to_channel_last(col("whitened").cast("array<float>"), "array<float>")
    lines = tensors.join(labels, LINE_KEY, "left").select(
        *LINE_KEY, "split", "label", pixels.alias("pixels")
    )
    examples = _with_holdout(lines, LINE_KEY, recipe.seed, stratified=True)

    run = TrainingRun(
        examples,
        LINE_KEY,
        _adapt_recipe_for_tensors(recipe),
        folder,
        score_fit_rows=False,
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_holdout_accuracy()
            run.log_loss(progress, logs.TRAINING_LOSS_LINE_FORMAT)
        if progress.due(save_every):
            run.save()
    return _predict_test_list(spark, source, run).selectExpr(
        *LINE_KEY, "pos", "label", "prediction IS NOT NULL AS scored", "prediction"
    )


def train_from_array_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.CONVNET,
    log_every: int = 100,
    predict_every: int = 5_000,
) -> DataFrame:
    """Train the main network directly from array files and their labels, and score the test split.

    Each shard's whitened file is preferred; ``shard_report`` shows which shards have no usable
    file. Values are not scaled, and non-finite values are replaced with 0. Each image is assigned
    a role: test, holdout, fit or unlabelled. Test and holdout images get a prediction, unless
    there was no training data.
    """
    folder = resolve_output_folder(spark, output, "array-training")
    shard_row_key = ["shard", "row_no"]
    shard_files = overwrite_table(
        select_shard_files(spark, source), folder, "shard_report"
    )
    labels = read_table(spark, source, "tensor_labels").select(
        "shard", col("line_no").alias("row_no"), parse_label("line_text").alias("label")
    )
    image_keys = read_shard_images(
        spark, source, shard_files, npy_source.KEY_SCHEMA
    ).join(labels, shard_row_key, "left")
    image_keys = materialize(image_keys.withColumn("shard_no", xxhash64("shard")))
    hashed_key = ["shard_no", "row_no"]
    roles = _with_holdout(image_keys, hashed_key, recipe.seed, stratified=True)

    tensors = read_shard_images(spark, source, shard_files, npy_source.TENSOR_SCHEMA)
    zero_filled = transform(
        "tensor", lambda value: when(is_finite(value), value).otherwise(0)
    )
    pixels = when(all_finite("tensor"), col("tensor")).otherwise(
        zero_filled.cast("array<float>")
    )
    examples = tensors.select(*shard_row_key, pixels.alias("pixels")).join(
        roles, shard_row_key
    )
    run = TrainingRun(
        examples,
        hashed_key,
        _adapt_recipe_for_tensors(recipe),
        folder,
        score_fit_rows=False,
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_holdout_accuracy()
            run.log_loss(progress, logs.TRAINING_LOSS_LINE_FORMAT)
        if progress.due(predict_every):
            run.write_test_predictions(shard_row_key)
            run.save()

    predictions = (
        run.predictions().filter(lit(run.step > 0)).select(*shard_row_key, "prediction")
    )
    scored = roles.select(*shard_row_key, "role").join(
        predictions, shard_row_key, "left"
    )
    result = (
        image_keys.drop("shard_no")
        .join(scored, shard_row_key, "left")
        .fillna({"role": "unlabelled"})
    )
    if not run.step:
        write_lines(
            result.filter("role = 'test'"),
            "prediction",
            shard_row_key,
            folder,
            PREDICTION_FILE,
        )
    return result


def train_allconv_resumable(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.ALLCONV_ELU,
    log_every: int = 100,
    save_every: int = 1_000,
    predict_every: int = 10_000,
) -> DataFrame:
    """Train the all-convolutional network with frequent checkpoints, and score all records."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    examples = _with_holdout(records, RECORD_KEY, recipe.seed, stratified=True)
    run = TrainingRun(
        examples, RECORD_KEY, recipe, resolve_output_folder(spark, output, "allconv")
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_holdout_accuracy()
        if progress.due(predict_every):
            run.write_test_predictions()
        if progress.due(save_every):
            run.save()
    run.write_test_predictions()
    return run.predictions().select(_RECORD_OUTPUT_COLUMNS)


def train_allconv_from_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.ALLCONV_RELU,
    steps: int | None = None,
    towers: int | None = None,
    rate_decay: float | None = None,
    average_decay: float | None = None,
    weight_decay: float | None = None,
    activation: str | None = None,
    log_every: int = 10,
    save_every: int = 100,
) -> DataFrame:
    """Train the all-convolutional network from manifests and PNG files, recording summaries.

    The options override the recipe; ``activation`` is relu or relu6. The averaged weights are
    published to the run's ``saved_models`` table, which the checkpoint evaluators can poll.
    """
    recipe = recipe.adjusted(
        steps=steps,
        towers=towers,
        rate_decay=rate_decay,
        average_decay=average_decay,
        weight_decay=weight_decay,
        activation=activation,
    )
    folder = resolve_output_folder(spark, output, "allconv-files")
    examples = split_train_lines_by_position(spark, source)
    run = TrainingRun(examples, LINE_KEY, recipe, folder)
    for progress in run.steps(summaries_every=save_every):
        if progress.due(log_every):
            run.folder.log(run.speed_line(progress))
        if progress.due(save_every):
            run.release("allconv")
            run.save()
    return run.predictions().select(_TRAIN_LINE_COLUMNS)


def train_relu6_towers_and_predict(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.ALLCONV_RELU6,
    steps: int | None = None,
    towers: int | None = None,
    log_every: int = 50,
    save_every: int = 1_000,
) -> DataFrame:
    """Train the ReLU6 network on the full train manifest and score the test manifest.

    Scoring uses the averaged weights. The per-tower batch size stays at 100, so ``towers`` sets the
    global batch size. Test lines without a valid image keep their position and get a null
    prediction, as do all test lines if there was no training data.
    """
    batch_size = towers and towers * (recipe.batch_size // recipe.towers)
    recipe = recipe.adjusted(steps=steps, towers=towers, batch_size=batch_size)
    manifest, labels, files = (
        read_table(spark, source, name)
        for name in ("manifest_lines", "label_lines", "image_files")
    )
    is_test = col("split") == "test"
    lines = lists.join_labels(manifest, labels, how="left").filter(
        is_test | is_trainable()
    )
    valid_images = materialize(
        lists.decode_manifest_images(lines, files)
        .filter("status = 'ok'")
        .drop("status")
    )
    examples = spread(valid_images, *LINE_KEY).withColumn("role", role(is_test, "test"))

    folder = resolve_output_folder(spark, output, "relu6-towers")
    run = TrainingRun(examples, LINE_KEY, recipe, folder, score_fit_rows=False)
    for progress in run.steps():
        if progress.due(log_every):
            run.folder.log(run.speed_line(progress))
        if progress.due(save_every):
            run.save()
    return _predict_test_list(spark, source, run, if_untrained=False).drop("pos")


def train_fractional_pool_net(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.FRACTIONAL_NET,
    log_every: int = 100,
    predict_every: int = 10_000,
) -> DataFrame:
    """Train the fractional max-pooling network, and predict by averaging ten stochastic passes."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    examples = _with_holdout(records, RECORD_KEY, recipe.seed, stratified=True)
    run = TrainingRun(
        examples, RECORD_KEY, recipe, resolve_output_folder(spark, output, "fractional")
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_loss(progress)
        if progress.due(predict_every):
            run.log_holdout_accuracy()
            run.write_test_predictions()
            run.save()
    run.write_test_predictions()
    return run.predictions().select(_RECORD_OUTPUT_COLUMNS)


def train_batchnorm_net(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.BATCHNORM_NET,
    log_every: int = 100,
    save_every: int = 5_000,
) -> DataFrame:
    """Train the batch-normalised network on random crops, and score the centre crops."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    train_records = records.filter(is_trainable())
    examples = _with_holdout(train_records, RECORD_KEY, recipe.seed, stratified=True)
    run = TrainingRun(
        examples, RECORD_KEY, recipe, resolve_output_folder(spark, output, "batchnorm")
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_holdout_accuracy()
        if progress.due(save_every):
            run.save()
    return run.predictions().select(_TRAIN_RECORD_COLUMNS)


def train_sigmoid_net(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.SIGMOID_NET,
    predict_every: int = 5_000,
) -> DataFrame:
    """Train with independent sigmoid outputs on all train records, and score the test split."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    examples = records.withColumn("role", role(col("split") == "test", "test"))
    folder = resolve_output_folder(spark, output, "sigmoid")
    run = TrainingRun(examples, RECORD_KEY, recipe, folder, score_fit_rows=False)
    for progress in run.steps():
        run.log_loss(progress)
        if progress.due(predict_every):
            run.write_test_predictions()
            run.save()
    run.write_test_predictions()
    return run.predictions("test").select("record_id", "label", "prediction")


def train_epochs_with_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.LENET,
    split_in_order: bool = False,
) -> DataFrame:
    """Train from manifests and PNG files, saving the model and a report after each epoch.

    A random 10% of each batch is held out, or the last 10% with ``split_in_order``. The ordered
    split is intended for ``ALLCONV_NESTEROV``, the all-convolutional recipe with momentum.
    """
    lines = materialize_labelled_lines(spark, source, "train")
    random_sort_key = KeyedRandom(recipe.seed, LINE_KEY).bits("holdout")
    order_by = ["slot"] if split_in_order else [random_sort_key, "slot"]
    roles = assign_batches(
        lines.select(LINE_KEY), LINE_KEY, recipe.batch_size
    ).withColumn("role", role(is_after_batch_fraction(order_by, Fraction(9, 10))))
    examples = spread(lines, *LINE_KEY).join(materialize(roles), LINE_KEY)
    run = TrainingRun(
        examples, LINE_KEY, recipe, resolve_output_folder(spark, output, "epochs")
    )
    for _ in run.epochs():
        run.write_class_report()
        run.save()
    return run.predictions().select(_TRAIN_LINE_COLUMNS)


def train_small_convnet(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.SMALL_NET,
    steps: int | None = None,
    normalize: bool = False,
    log_every: int = 50,
) -> DataFrame:
    """Train a small network for ``steps`` steps, evaluate it on a random holdout and save it.

    ``normalize`` adds per-channel batch normalisation after the first convolution.
    """
    if normalize:
        recipe = recipes.with_first_layer_normalized(recipe)
    scored = _train_baseline(
        spark, source, output, recipe.adjusted(steps=steps), log_every
    )
    return scored.select(_TRAIN_RECORD_COLUMNS)


def train_small_normalized_net(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.SMALL_NORMALIZED_NET,
    log_every: int = 50,
) -> DataFrame:
    """Train the small normalised network without pooling, and also return its rectified logits."""
    scored = _train_baseline(spark, source, output, recipe, log_every)
    return scored.select("record_id", "label", "role", "logits", "prediction")


def train_wide_net_with_validation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    recipe: Recipe = recipes.WIDE_NET,
) -> DataFrame:
    """Train the wide network with per-epoch shuffling and validation; evaluate it on a holdout."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    records_with_role = _with_holdout(
        records.filter(is_trainable()), RECORD_KEY, recipe.seed, stratified=False
    )
    rng = KeyedRandom(recipe.seed, RECORD_KEY)
    is_fit = col("role") == "fit"
    validation = exact_sample(
        records_with_role.filter(is_fit), rng, Fraction(33, 100), purpose="validation"
    )
    examples = records_with_role.withColumn(
        "role", when(is_fit & validation.chosen, "validation").otherwise(col("role"))
    )

    folder = resolve_output_folder(spark, output, "wide")
    run = TrainingRun(examples, RECORD_KEY, recipe, folder)
    for epoch in run.epochs():
        loss, accuracy_pct = run.measure("validation")
        run.folder.log(
            f"epoch {epoch} validation loss: {loss:.4f}, accuracy: {accuracy_pct:.4f}%"
        )
        run.save()
    loss, accuracy_pct = run.measure("holdout")
    write_report(
        folder,
        "holdout.txt",
        f"holdout loss: {loss:.4f}",
        f"holdout accuracy: {accuracy_pct:.4f}%",
    )
    return run.predictions().select(_TRAIN_RECORD_COLUMNS)


def _train_baseline(
    spark: SparkSession, source: Source, output: Output, recipe: Recipe, log_every: int
) -> DataFrame:
    """Train with a random 10% holdout, and score all train records including the holdout."""
    records, recipe = _load_records_and_recipe(spark, source, recipe)
    train_records = records.filter(is_trainable())
    examples = _with_holdout(train_records, RECORD_KEY, recipe.seed, stratified=False)
    run = TrainingRun(
        examples, RECORD_KEY, recipe, resolve_output_folder(spark, output, "small")
    )
    for progress in run.steps():
        if progress.due(log_every):
            run.log_loss(progress)
            run.folder.log(
                f"iteration {progress.step} batch accuracy: {progress.accuracy:.4%}"
            )
        if progress.is_last:
            run.log_holdout_accuracy()
            run.save()
    return run.predictions()


def _load_or_build_tensors(
    spark: SparkSession, source: Source, folder: Location
) -> DataFrame:
    """Load the whitened tensors cached in ``folder``, rebuilding them if missing or stale."""
    ids = lists.parse_manifest_ids(read_table(spark, source, "manifest_lines"))
    files = read_table(spark, source, "image_files")
    file_hashes = lists.join_file_bytes(
        ids, files.withColumn("file_bytes", md5("file_bytes"))
    )
    fingerprint = compute_fingerprint(file_hashes, *file_hashes.columns).encode()
    fingerprint_file = folder / "whitened_from.txt"
    if fingerprint_file.exists() and fingerprint_file.read_bytes() == fingerprint:
        if (tensors := read_completed_splits(spark, folder, "whitened")) is not None:
            return tensors
    elif RunFolder(folder).saved_steps():
        raise ValueError(f"{folder} holds a run with other lists or images")
    fingerprint_file.write_bytes(b"")
    tensors = preprocess_and_whiten(spark, source, folder)
    fingerprint_file.write_bytes(fingerprint)
    return tensors


def _predict_test_list(
    spark: SparkSession, source: Source, run: TrainingRun, if_untrained: bool = True
) -> DataFrame:
    """Write the prediction file and return ``pos``, ``label`` and ``prediction`` per test line."""
    test_lines = read_table(spark, source, "manifest_lines").filter("split = 'test'")
    labels = lists.parse_label_lines(read_table(spark, source, "label_lines"))
    scored = run.predictions("test").filter(lit(if_untrained or run.step > 0))
    predictions = materialize(
        with_row_number(test_lines.select(LINE_KEY), LINE_KEY)
        .join(labels, LINE_KEY, "left")
        .join(scored.select(*LINE_KEY, "prediction"), LINE_KEY, "left")
    )
    write_lines(
        predictions, "prediction", ["pos"], run.folder.location, PREDICTION_FILE
    )
    return predictions


def _load_records_and_recipe(
    spark: SparkSession, source: Source, recipe: Recipe
) -> tuple[DataFrame, Recipe]:
    """Return test and trainable records, whitened if available or else raw, and their recipe."""
    whitened = read_prepared_records(spark, source)
    if whitened is None:
        records = filter_valid_records(
            spread(read_table(spark, source, "image_records"), "record_id")
        )
    else:
        # Array file scans are already partitioned across all cores, so skip the repartition.
        tensors = (
            whitened if Inputs.of(source).arrays else spread(whitened, "record_id")
        )
        records = tensors.withColumnRenamed("whitened", "pixels")
        records = records.filter(is_vector("pixels", IMAGE_SHAPE.size))
        recipe = _adapt_recipe_for_tensors(recipe)
    return records.filter(is_trainable() | (col("split") == "test")), recipe


def _adapt_recipe_for_tensors(recipe: Recipe) -> Recipe:
    """Return the recipe with scaling disabled, for input that is already scaled."""
    return replace(recipe, network=replace(recipe.network, scaling="none"))


def _with_holdout(
    rows: DataFrame, key: list[str], seed: int, stratified: bool
) -> DataFrame:
    """Add ``role``: test for test rows, holdout for a random 10% of trainable rows, else fit."""
    stratify_by = "label" if stratified else None
    holdout = exact_sample(
        rows.filter(is_trainable()), KeyedRandom(seed, key), stratify_by=stratify_by
    )
    is_test = col("split") == "test"
    role_col = when(is_test, "test").otherwise(role(holdout.chosen))
    return rows.filter(is_test | is_trainable()).withColumn("role", role_col)
