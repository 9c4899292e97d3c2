"""Prepare text corpora for training language models.

Unless documented otherwise, `docs` is a DataFrame with an integer `doc_id` and a string `text`.
Both are nullable, and duplicate rows are allowed. Extra columns pass through unchanged unless an
output column of the same name overwrites them. Empty input gives empty output.

Several operators scan their input more than once, so materialize expensive or nondeterministic
inputs first.
"""

import sys

from pyspark import cloudpickle

from starloom import errors

# Serialize this code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
