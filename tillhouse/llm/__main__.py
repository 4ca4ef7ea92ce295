from inspect import getmembers, isfunction

from tillhouse.llm import queries
from tillhouse.llm.commands import run_command

run_command(
    {
        name: query
        for name, query in getmembers(queries, isfunction)
        if query.__module__ == queries.__name__
    }
)
