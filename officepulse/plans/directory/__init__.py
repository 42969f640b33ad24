"""The office directory: group history, contact sheets, names, codes and locations."""
