"""Jobs over a data folder.

Each function takes a session and the folder holding the tables (one
``<table>.parquet`` per table), plus parameters with the defaults the app
uses, and returns a DataFrame.  Jobs that write tables place them in fresh
folders under the session's shared checkpoint folder unless given a target.
"""
