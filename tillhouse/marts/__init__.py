"""Business reports over the silver and gold tables. Each takes DataFrames and returns one."""
