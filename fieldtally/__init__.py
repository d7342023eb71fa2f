"""Load, reconcile and report on field-service tickets and their invoices."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side Python helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
