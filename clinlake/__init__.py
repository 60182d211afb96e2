"""Clinical lakehouse analytics on Spark: FHIR landing data to typed, patient and model tables."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs,
# mapInPandas) travel with the task, so executors need no separate install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
