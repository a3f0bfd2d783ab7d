"""dealscope: Spark jobs that value private placements over their lock-up and report on them."""
