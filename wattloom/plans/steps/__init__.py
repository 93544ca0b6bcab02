"""Jobs that run a single preparation or modelling step in isolation over the full inputs.

Use them to inspect a step's output when debugging a feature or forecast. They call the same
functions and operators as the full jobs.
"""
