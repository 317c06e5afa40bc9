"""Versioned model registry in the warehouse. A new version becomes current only after it is fully saved."""

from typing import TypeVar
from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable

from tillhouse.storage.folder import Folder
from tillhouse.storage.warehouse import LEARNING, Warehouse

Fitted = TypeVar("Fitted", bound=MLReadable)


def save_model(warehouse: Warehouse, name: str, model: MLWritable) -> None:
    """Save ``model`` as the latest version of ``name``. Previous versions are retained."""
    folder = Folder(warehouse.spark, warehouse.path(LEARNING, name))
    model_path = f"fits/{uuid4().hex}"
    model.save(f"{folder.uri}/{model_path}")
    folder.create_text(
        f"versions/{len(_list_versions(folder)) + 1:010d}.txt", model_path
    )


def load_model(warehouse: Warehouse, name: str, model_class: type[Fitted]) -> Fitted:
    """Load the latest version of the model saved under ``name``."""
    folder = Folder(warehouse.spark, warehouse.path(LEARNING, name))
    versions = _list_versions(folder)
    if not versions:
        raise FileNotFoundError(f"no model has been stored at {folder.uri}")
    return model_class.load(
        f"{folder.uri}/{folder.read_text(f'versions/{versions[-1]}')}"
    )


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names("versions") if name.endswith(".txt")]
