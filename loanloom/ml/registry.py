"""Model registry with sequential versions, one of which is active."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.ml.encoding import Encoding
from loanloom.ml.logistic import LogisticModel
from loanloom.ml.scoring import RiskModel
from loanloom.ml.trees import ForestModel, TreeModel
from loanloom.runtime import run_concurrently
from loanloom.sources.warehouse import Warehouse

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (LogisticModel, TreeModel, ForestModel)
}
_PROMOTED = "_PROMOTED"


@dataclass(frozen=True)
class Scorer:
    """A model bundled with its feature encoder and the split that identifies its training customers."""

    encoding: Encoding
    model: RiskModel
    split: DataFrame

    def score(self, features_df: DataFrame) -> DataFrame:
        """Encode and score a batch or streaming DataFrame of unencoded features."""
        return self.model.score(self.encoding.transform(features_df))


class ModelRegistry:
    """Stores immutable model versions under `<warehouse>/models`.

    The promotion marker is written last, so a partially saved version never becomes active.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = warehouse.root / "models"

    def versions(self) -> list[int]:
        return self._folder.numbered_entries()

    def version_in_use(self) -> int | None:
        """Return the latest promoted version, or None if no version has been promoted."""
        promoted_versions = (
            v
            for v in reversed(self.versions())
            if (self._folder / f"{v}/{_PROMOTED}").exists()
        )
        return next(promoted_versions, None)

    def save(self, scorer: Scorer, promote: bool = True) -> int:
        version = max(self.versions(), default=0) + 1
        version_dir = self._folder / str(version)
        (version_dir / "kind.json").write_json(type(scorer.model).__name__)
        run_concurrently(
            self._spark,
            lambda: scorer.encoding.save(version_dir / "encoding"),
            lambda: scorer.model.save(version_dir / "model"),
            lambda: scorer.split.write.parquet(f"{version_dir}/split"),
        )
        if promote:
            (version_dir / _PROMOTED).touch()
        return version

    def load(self, version: int | None = None) -> Scorer:
        """Load the given version, defaulting to the active one."""
        version = version or self.version_in_use()
        if version is None:
            raise FileNotFoundError(f"No model has been promoted in {self._folder}")
        version_dir = self._folder / str(version)
        return Scorer(
            Encoding.load(self._spark, version_dir / "encoding"),
            _MODEL_CLASSES[(version_dir / "kind.json").read_json()].load(
                self._spark, version_dir / "model"
            ),
            self._spark.read.parquet(f"{version_dir}/split"),
        )
