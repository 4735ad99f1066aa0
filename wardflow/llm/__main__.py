from wardflow.cli import main
from wardflow.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
