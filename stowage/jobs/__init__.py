"""Jobs that write files and return their output as a DataFrame.

Each job writes to subdirectories of ``out`` and overwrites only those. If ``out`` is omitted, jobs that
require file output default to a new directory under the cluster's shared directory; the rest skip
writing.
"""
