"""Jobs that write tables. Without a ``target``, output goes to an application-scoped scratch directory."""
