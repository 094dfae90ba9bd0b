"""Tables and load jobs for the Bronze, Silver and Gold layers."""
