from emberfit.cli import main
from emberfit.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
