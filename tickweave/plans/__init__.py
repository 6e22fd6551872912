"""Jobs that wire operators over the tables of one data folder."""
