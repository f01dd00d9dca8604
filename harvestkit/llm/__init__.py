"""Operators that prepare text for training language models.

Each module holds one operator as functions on DataFrames; :mod:`.jobs` applies
them to the tables of a folder.  Nothing else in the library imports this
package.
"""

from __future__ import annotations

import sys

from harvestkit.session import ship_by_value

# Executors get the functions of this package with the tasks and need no copy of it.
ship_by_value(sys.modules[__name__])
