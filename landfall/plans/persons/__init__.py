"""Entity resolution: link entries to persons."""
