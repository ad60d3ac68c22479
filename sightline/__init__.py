"""Sightline: Spark jobs that load scraped sighting reports into a validated warehouse."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
