"""Write tables to a mounted folder without spawning subprocesses.

PySpark ships without Hadoop's native library, so Hadoop spawns a `chmod` process from the executor for every file,
checksum and directory it creates on a `file:` path. The Java class below sets the same permissions with a system call.
"""

from lumenfold.functions.java import register_class
from lumenfold.sources.folders import Folder

_JAVA_CLASS_NAME = "LumenfoldMountedFiles"
_JAVA_SOURCE = """
import java.io.IOException;
import java.nio.file.Files;
import java.nio.file.attribute.PosixFilePermissions;
import org.apache.hadoop.fs.LocalFileSystem;
import org.apache.hadoop.fs.Path;
import org.apache.hadoop.fs.RawLocalFileSystem;
import org.apache.hadoop.fs.permission.FsPermission;

public class LumenfoldMountedFiles extends LocalFileSystem {
    public LumenfoldMountedFiles() {
        super(new Raw());
    }

    public static class Raw extends RawLocalFileSystem {
        public void setPermission(Path path, FsPermission mode) throws IOException {
            if (mode.getStickyBit()) super.setPermission(path, mode);
            else Files.setPosixFilePermissions(pathToFile(path).toPath(), PosixFilePermissions.fromString("" + mode));
        }
    }
}
"""


def get_write_options(folder: Folder) -> dict[str, str]:
    """Return the options for a single write to `folder`. Only `file:` paths need any."""
    if not folder.uri().startswith("file:"):
        return {}
    spark = folder.spark
    spark._jsc.hadoopConfiguration().setClassLoader(
        register_class(spark, _JAVA_CLASS_NAME, _JAVA_SOURCE)
    )
    return {"fs.file.impl": _JAVA_CLASS_NAME, "fs.file.impl.disable.cache": "true"}
