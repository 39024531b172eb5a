"""Jobs that write the silver and gold tables of a lake folder."""
