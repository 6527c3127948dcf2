"""Ship this package to executors so that it does not need to be installed on them."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyreel.workspace import get_file_system, new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it to the executors' Python path, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                arcname = module_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(arcname, module_path.read_bytes())
        fs, path = get_file_system(
            spark, f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        )
        stream = fs.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        fs.deleteOnExit(path)
        sc.addPyFile(path.toString())
        _shipped_contexts.add(sc)
