"""Compile small Java classes to use standard library features that have no built-in Spark function.

The source is compiled by Janino, which is bundled with Spark, so no JDK or build step is required.
Spark distributes the resulting JAR to the executors like any other.
"""

import io
import threading
import zipfile
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function
from pyspark.sql.types import DataType

from lumenfold.functions.columns import ColumnOrName
from lumenfold.sources.folders import get_jar_folder

_CLASS_REGISTRATION_LOCK = threading.Lock()
_REGISTERED_CLASSES: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def _build_jar(spark: SparkSession, source: str) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    buffer = io.BytesIO()
    compiler.cook(source)
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name}.class", bytes(bytecode))
    return buffer.getvalue()


def register_class(spark: SparkSession, class_name: str, source: str) -> JavaObject:
    """Add the public class declared in `source` to the session's classpath and return a class loader for it."""
    with _CLASS_REGISTRATION_LOCK:
        if class_name not in (
            registered := _REGISTERED_CLASSES.setdefault(spark, set())
        ):
            jar = get_jar_folder(spark) / f"{class_name}.jar"
            if not jar.exists():
                jar.write_file(_build_jar(spark, source))
            spark.sql(f'ADD JAR "{jar.uri()}"')
            registered.add(class_name)
    return spark._jsparkSession.sharedState().jarClassLoader()


@dataclass(frozen=True)
class JavaFunction:
    """A Java UDF callable on columns. Its class implements one of Spark's `UDF` interfaces, without generics."""

    name: str
    source: str
    returns: str

    def __call__(self, spark: SparkSession, *cols: ColumnOrName) -> Column:
        java_udf = (
            register_class(spark, self.name, self.source)
            .loadClass(self.name)
            .newInstance()
        )
        # `registerJavaFunction` looks for the interface's type arguments, which Janino does not record.
        session = spark._jsparkSession
        session.udf().register(
            self.name,
            java_udf,
            session.parseDataType(DataType.fromDDL(self.returns).json()),
        )
        return call_function(self.name, *cols)
