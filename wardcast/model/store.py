"""Versioned storage for risk models, with sequential ids in training order."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wardcast.filesystem import Folder
from wardcast.model.postcodes import PostcodeEncoding
from wardcast.model.training import RiskModel
from wardcast.parallel import run_concurrently
from wardcast.sources.warehouse import Warehouse


class ModelStore:
    """Stores each model in a new folder. A model only becomes the latest once fully written."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @classmethod
    def of(cls, warehouse: Warehouse) -> "ModelStore":
        return cls(warehouse.folder / "models")

    def is_empty(self) -> bool:
        return self.newest() is None

    def newest(self) -> str | None:
        """Return the id of the latest fully written model, or None if there is none."""
        return next(
            (n for n in reversed(self._ids()) if (self.folder / n).is_complete()), None
        )

    def save(self, model: RiskModel, leaderboard: DataFrame | None = None) -> str:
        """Save ``model`` and its optional selection ``leaderboard``, and return the model id."""
        model_id = f"{max(map(int, self._ids()), default=0) + 1:08d}"
        folder = self.folder / model_id
        artifacts = self.records(model_id)
        tables = {
            "postcode_evidence": model.encoding.evidence,
            "postcode_effects": model.effects,
            "leaderboard": leaderboard,
        }
        run_concurrently(
            folder.spark,
            partial(
                PipelineModel([model.classifier]).save, (folder / "classifier").path
            ),
            *(
                partial(artifacts[name].replace, df)
                for name, df in tables.items()
                if df is not None
            ),
        )
        folder.mark_complete()
        return model_id

    def load(self, model_id: str | None = None) -> RiskModel:
        """Load the model with the given id, defaulting to the latest."""
        model_id = model_id or self.newest()
        if model_id is None:
            raise FileNotFoundError(f"No model has been saved in {self.folder.path}.")
        artifacts = self.records(model_id)
        (classifier,) = PipelineModel.load(
            (artifacts.folder / "classifier").path
        ).stages
        postcode_stats = artifacts["postcode_evidence"].read()
        effects = artifacts["postcode_effects"].read()
        return RiskModel(classifier, PostcodeEncoding(postcode_stats), effects)

    def records(self, model_id: str) -> Warehouse:
        """Return the warehouse of tables stored with a model."""
        return Warehouse(self.folder.spark, (self.folder / model_id).path)

    def _ids(self) -> list[str]:
        return [name for name in self.folder.names() if name.isdecimal()]
