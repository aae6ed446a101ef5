"""Plans that apply the history operators to other datasets: events and orders."""
