"""headway: reconcile GTFS-Realtime feed archives with their GTFS timetables on Spark.

The package turns timetable versions into dated stop events, matches realtime
trip updates and vehicle positions to scheduled runs, computes stop and trip
delays, restores missing stop times from earlier observations, infers
cancellations inside declared replacement periods, and reports match quality,
all as DataFrame operators that Catalyst plans end to end.

Layout:

* ``functions``  column expressions (GTFS time text, service-day instants, IDs)
* ``sources``    table readers, the protobuf codec and timetable import
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over an archive folder, one per published query
* ``streaming``  Structured Streaming jobs built on the same operators
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
