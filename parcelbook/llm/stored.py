"""Tables written once and read back, to cut lineage and reuse results.

A stored table lies in the shared folder that the session names in
``spark.checkpoint.dir``, so it outlives any executor and its size is known
to the planner.
"""

from parcelbook.plans.storage import stored

__all__ = ["stored"]
